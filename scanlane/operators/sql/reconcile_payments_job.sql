WITH trips AS (
  SELECT s.id, s.user_id, s.status, coalesce(sum(l.qty * l.unit_price), 0) AS due
  FROM shop_sessions s
  LEFT JOIN (SELECT * FROM cart_lines WHERE product_id IN (SELECT id FROM products)) l
    ON lower(rtrim(s.id, ' ')) = lower(rtrim(l.session_id, ' '))
  GROUP BY s.id, s.user_id, s.status
),
paid AS (
  SELECT p.id AS payment_id, p.session_id, p.user_id AS payer, p.total_amount, t.*
  FROM payments p LEFT JOIN trips t ON lower(rtrim(t.id, ' ')) = lower(rtrim(p.session_id, ' '))
  WHERE p.status = 'success'
)
SELECT 'unpaid' AS finding, id AS session_id, '' AS payment_id, CAST(0 AS BIGINT) AS paid, CAST(due AS BIGINT) AS due
FROM trips WHERE status = 'completed' AND due > 0 AND id NOT IN (SELECT id FROM paid WHERE id IS NOT NULL)
UNION ALL SELECT 'paid_again', id, '', sum(total_amount), any_value(due) FROM paid WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'unknown_trip', session_id, payment_id, total_amount, NULL FROM paid WHERE id IS NULL
UNION ALL SELECT 'wrong_amount', id, payment_id, total_amount, due FROM paid WHERE total_amount <> due
UNION ALL SELECT 'wrong_payer', id, payment_id, total_amount, due FROM paid WHERE payer <> user_id
UNION ALL SELECT 'not_completed', id, payment_id, total_amount, due FROM paid WHERE id IS NOT NULL AND status IS DISTINCT FROM 'completed'
