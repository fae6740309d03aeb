-- Every distinct trip read: the trip's line count and totals when visible, else the reason.
WITH reqs AS (
  SELECT DISTINCT request_id, caller_id, lower(rtrim(path_param, ' ')) AS k
  FROM api_requests WHERE route = 'GET /api/sessions/:id'
), trips AS (
  SELECT lower(rtrim(s.id, ' ')) AS k, arg_min(s.id, s.id) AS session_id, arg_min(s.user_id, s.id) AS user_id
  FROM shop_sessions s WHERE s.id IS NOT NULL AND s.user_id IN (SELECT id FROM accounts WHERE id IS NOT NULL)
  GROUP BY 1
), admins AS (SELECT DISTINCT id FROM accounts WHERE role = 'admin'), vis AS (
  SELECT r.request_id, t.session_id,
         CASE WHEN r.caller_id IS NULL THEN 'unauthenticated'
              WHEN t.session_id IS NULL THEN 'not_found'
              WHEN r.caller_id <> t.user_id AND r.caller_id NOT IN (SELECT id FROM admins) THEN 'forbidden' END AS reason
  FROM reqs r LEFT JOIN trips t ON t.k = r.k
), totals AS (
  SELECT l.session_id, COUNT(*) AS n, SUM(l.qty * l.unit_price) AS total, COALESCE(SUM(l.qty * p.weight_kg), 0) AS weight
  FROM cart_lines l JOIN products p ON p.id = l.product_id GROUP BY l.session_id
)
SELECT v.request_id, v.session_id, v.reason,
       CASE WHEN v.reason IS NULL THEN CAST(COALESCE(t.n, 0) AS INTEGER) END AS line_count,
       CASE WHEN v.reason IS NULL THEN CAST(COALESCE(t.total, 0) AS BIGINT) END AS total,
       CASE WHEN v.reason IS NULL THEN CAST(COALESCE(t.weight, 0) AS DECIMAL(38,3)) END AS total_weight
FROM vis v LEFT JOIN totals t ON t.session_id = v.session_id
