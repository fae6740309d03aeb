-- Alerts after admins' resolve requests: named alerts become resolved, others stay as stored.
WITH named AS (
  SELECT DISTINCT TRY_CAST(path_param AS BIGINT) AS id FROM api_requests
  WHERE route = 'PATCH /api/admin/alerts/:id/resolve'
    AND regexp_full_match(path_param, '-?[0-9]+')
    AND caller_id IN (SELECT id FROM accounts WHERE role = 'admin')
)
SELECT a.id, CASE WHEN n.id IS NOT NULL THEN true ELSE a.resolved END AS resolved
FROM alerts a LEFT JOIN named n ON n.id = a.id
