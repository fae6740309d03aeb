-- New accounts for accepted sign-ups, numbered after the largest id in arrival order.
WITH r AS (SELECT DISTINCT request_id, ts, body FROM api_requests WHERE route = 'POST /api/auth/register'),
o AS (SELECT *, COALESCE(json_valid(body) AND TRY(json_type(body)) = 'OBJECT', false) AS is_obj FROM r),
v AS (
  SELECT request_id, ts, is_obj,
         CASE WHEN is_obj AND json_type(body, '$.full_name') = 'VARCHAR' THEN body ->> '$.full_name' END AS full_name,
         CASE WHEN is_obj AND json_type(body, '$.phone') = 'VARCHAR' THEN body ->> '$.phone' END AS phone,
         CASE WHEN is_obj AND json_type(body, '$.password') = 'VARCHAR' THEN body ->> '$.password' END AS password
  FROM o
), j AS (
  SELECT *, length(password) AS plen, lower(rtrim(phone, ' ')) AS pkey,
         (NOT is_obj OR full_name IS NULL OR full_name = '' OR phone IS NULL OR phone = ''
          OR password IS NULL OR password = '') AS missing,
         COALESCE(length(password) < 6, false) AS short,
         COALESCE(length(full_name) > 100 OR length(phone) > 20, false) AS too_long
  FROM v
), stored AS (SELECT DISTINCT lower(rtrim(phone, ' ')) AS pkey FROM accounts WHERE phone IS NOT NULL),
firsts AS (
  SELECT pkey, min({'ts': ts, 'request_id': request_id}) AS f FROM j
  WHERE NOT missing AND NOT short AND NOT too_long AND pkey NOT IN (SELECT pkey FROM stored)
  GROUP BY pkey
), judged AS (
  SELECT j.request_id, j.ts, j.full_name, j.phone,
         CASE WHEN j.missing THEN 'missing_field'
              WHEN j.short THEN 'short_password'
              WHEN j.pkey IN (SELECT pkey FROM stored) OR firsts.f < {'ts': j.ts, 'request_id': j.request_id} THEN 'phone_taken'
              WHEN j.too_long THEN 'bad_value' END AS reason
  FROM j LEFT JOIN firsts ON firsts.pkey = j.pkey
), new_accounts AS (
  SELECT request_id, (SELECT COALESCE(MAX(id), 0) FROM accounts) + ROW_NUMBER() OVER (ORDER BY ts, request_id) AS id,
         full_name, phone, ts
  FROM judged WHERE reason IS NULL
)
SELECT request_id, CAST(id AS BIGINT) AS id, full_name, phone, 'shopper' AS role, ts AS created_at, ts AS updated_at
FROM new_accounts
