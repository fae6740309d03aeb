-- Every account with its trip count, successful spend and the fanned-out spend.
WITH trips AS (SELECT user_id, COUNT(DISTINCT id) AS n FROM shop_sessions GROUP BY user_id),
     spent AS (SELECT user_id, SUM(total_amount) AS s FROM payments WHERE status = 'success' GROUP BY user_id)
SELECT a.id, a.full_name, a.phone, a.role, a.created_at,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS total_sessions,
       CAST(COALESCE(p.s, 0) AS BIGINT) AS total_spent,
       CAST(COALESCE(p.s, 0) * GREATEST(COALESCE(t.n, 0), 1) AS BIGINT) AS total_spent_fanout
FROM accounts a LEFT JOIN trips t ON t.user_id = a.id LEFT JOIN spent p ON p.user_id = a.id
