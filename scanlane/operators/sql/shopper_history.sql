-- Each user's 20 latest completed or active trips with cart and payment facts.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY started_at DESC NULLS LAST, id) AS rank
  FROM shop_sessions WHERE status IN ('completed', 'active')
), lines AS (
  SELECT session_id, COUNT(*) AS n, SUM(qty * unit_price) AS total FROM cart_lines GROUP BY session_id
), pays AS (
  SELECT session_id, MAX(payment_method) AS payment_method, MAX(id) AS txn_id, COUNT(*) AS n
  FROM payments GROUP BY session_id
)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.id, r.status, r.started_at, r.ended_at,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS item_count,
       CAST(COALESCE(l.total, 0) AS BIGINT) AS total,
       p.payment_method, p.txn_id,
       CAST(COALESCE(l.n, 0) * GREATEST(COALESCE(p.n, 0), 1) AS BIGINT) AS item_count_fanout,
       CAST(COALESCE(l.total, 0) * GREATEST(COALESCE(p.n, 0), 1) AS BIGINT) AS total_fanout
FROM ranked r LEFT JOIN lines l ON l.session_id = r.id LEFT JOIN pays p ON p.session_id = r.id
WHERE r.rank <= 20
