-- Trips completed on 2026-11-30 (UTC) with owner, latest payment and line counts.
WITH done AS (
  SELECT s.id, s.ended_at, a.full_name, a.phone
  FROM shop_sessions s JOIN accounts a ON a.id = s.user_id
  WHERE s.status = 'completed'
    AND s.ended_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00'
    AND s.ended_at <  TIMESTAMPTZ '2026-12-01 00:00:00+00'
), pays AS (
  SELECT session_id,
         arg_max(total_amount, (created_at, id)) AS total_amount,
         arg_max(payment_method, (created_at, id)) AS payment_method,
         arg_max(id, (created_at, id)) AS txn_id,
         COUNT(*) AS n
  FROM payments GROUP BY session_id
), lines AS (
  SELECT session_id, COUNT(*) AS n FROM cart_lines GROUP BY session_id
)
SELECT d.id, d.ended_at, d.full_name, d.phone, p.total_amount, p.payment_method, p.txn_id,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS item_count,
       CAST(COALESCE(l.n, 0) * GREATEST(COALESCE(p.n, 0), 1) AS BIGINT) AS item_count_fanout
FROM done d LEFT JOIN pays p ON p.session_id = d.id LEFT JOIN lines l ON l.session_id = d.id
