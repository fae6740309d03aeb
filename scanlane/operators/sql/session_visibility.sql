-- For each distinct trip read: the matched trip (owner must exist) and why the caller may not see it.
WITH reqs AS (
  SELECT DISTINCT request_id, caller_id, lower(rtrim(path_param, ' ')) AS k
  FROM api_requests WHERE route = 'GET /api/sessions/:id'
), trips AS (
  SELECT lower(rtrim(s.id, ' ')) AS k, arg_min(s.id, s.id) AS session_id, arg_min(s.user_id, s.id) AS user_id
  FROM shop_sessions s WHERE s.id IS NOT NULL AND s.user_id IN (SELECT id FROM accounts WHERE id IS NOT NULL)
  GROUP BY 1
), admins AS (SELECT DISTINCT id FROM accounts WHERE role = 'admin')
SELECT r.request_id, t.session_id,
       CASE WHEN r.caller_id IS NULL THEN 'unauthenticated'
            WHEN t.session_id IS NULL THEN 'not_found'
            WHEN r.caller_id <> t.user_id AND r.caller_id NOT IN (SELECT id FROM admins) THEN 'forbidden' END AS reason
FROM reqs r LEFT JOIN trips t ON t.k = r.k
