-- Each distinct profile request answered with the caller's account.
WITH reqs AS (SELECT DISTINCT request_id, caller_id FROM api_requests WHERE route = 'GET /api/auth/me')
SELECT r.request_id, r.caller_id, a.id IS NOT NULL AS found, a.id, a.full_name, a.phone, a.role, a.created_at
FROM reqs r LEFT JOIN accounts a ON a.id = r.caller_id
