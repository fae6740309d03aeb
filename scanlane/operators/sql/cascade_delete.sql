-- Accounts created before 2025-03-01 deleted with their trips and lines unless a payment references them.
WITH d AS (SELECT DISTINCT id FROM accounts WHERE created_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'),
trips AS (SELECT s.id AS session_id, s.user_id FROM shop_sessions s WHERE s.user_id IN (SELECT id FROM d)),
blocked AS (
  SELECT user_id AS id FROM payments WHERE user_id IS NOT NULL
  UNION SELECT t.user_id FROM payments p JOIN trips t ON p.session_id = t.session_id
),
per_user AS (
  SELECT t.user_id, COUNT(*) AS trips,
         SUM((SELECT COUNT(*) FROM cart_lines l WHERE l.session_id = t.session_id)) AS lines
  FROM trips t GROUP BY t.user_id
)
SELECT d.id,
       CASE WHEN d.id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) THEN 'not_found'
            WHEN d.id IN (SELECT id FROM blocked) THEN 'blocked' ELSE 'deleted' END AS outcome,
       CAST(CASE WHEN d.id IN (SELECT id FROM blocked) THEN 0 ELSE COALESCE(u.trips, 0) END AS BIGINT) AS sessions_deleted,
       CAST(CASE WHEN d.id IN (SELECT id FROM blocked) THEN 0 ELSE COALESCE(u.lines, 0) END AS BIGINT) AS lines_deleted
FROM d LEFT JOIN per_user u ON u.user_id = d.id
