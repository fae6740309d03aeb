-- Each distinct login's phone resolved to the account with the smallest id among matches.
WITH r AS (SELECT DISTINCT request_id, body FROM api_requests WHERE route = 'POST /api/auth/login'),
l AS (
  SELECT request_id,
         CASE WHEN COALESCE(json_valid(body) AND TRY(json_type(body)) = 'OBJECT', false)
                   AND TRY(json_type(body, '$.phone')) = 'VARCHAR' THEN TRY(body ->> '$.phone') END AS phone
  FROM r
), hits AS (
  SELECT l.request_id, a.id, a.full_name, a.role, ROW_NUMBER() OVER (PARTITION BY l.request_id ORDER BY a.id) AS k
  FROM l JOIN accounts a ON lower(rtrim(a.phone, ' ')) = lower(rtrim(l.phone, ' '))
  WHERE l.phone <> '' AND a.phone <> ''
)
SELECT l.request_id, l.phone, h.id IS NOT NULL AS found, h.id, h.full_name AS name, h.role
FROM l LEFT JOIN hits h ON h.request_id = l.request_id AND h.k = 1
