-- One new active trip per distinct trip-start request from a known account.
SELECT DISTINCT r.request_id,
       'SESS-' || upper(substr(sha256(CAST(r.request_id AS VARCHAR)), 1, 24)) AS id,
       r.caller_id AS user_id, 'active' AS status, r.ts AS started_at, CAST(NULL AS TIMESTAMPTZ) AS ended_at
FROM api_requests r
WHERE r.route = 'POST /api/sessions' AND r.caller_id IN (SELECT id FROM accounts WHERE id IS NOT NULL)
