-- One row per element of each distinct cart sync's items array, with integers coerced.
WITH r AS (SELECT DISTINCT request_id, body FROM api_requests WHERE route = 'PUT /api/sessions/:id/items'),
o AS (SELECT request_id, body FROM r WHERE json_valid(body) AND TRY(json_type(body)) = 'OBJECT'),
a AS (SELECT request_id, json_extract(body, '$.items') AS items FROM o WHERE json_type(body, '$.items') = 'ARRAY'),
e AS (SELECT request_id, items, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS position FROM a),
v AS (
  SELECT request_id, position,
         json_extract(items, '$[' || position || '].product_id') AS pid,
         json_extract(items, '$[' || position || '].qty') AS qty
  FROM e
)
SELECT request_id, CAST(position AS INTEGER) AS position,
       CASE WHEN json_type(pid) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(pid AS VARCHAR) AS BIGINT)
            WHEN json_type(pid) = 'VARCHAR' AND regexp_full_match(pid ->> '$', '-?[0-9]+') THEN TRY_CAST(pid ->> '$' AS BIGINT)
       END AS product_id,
       CASE WHEN json_type(qty) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(qty AS VARCHAR) AS BIGINT)
            WHEN json_type(qty) = 'VARCHAR' AND regexp_full_match(qty ->> '$', '-?[0-9]+') THEN TRY_CAST(qty ->> '$' AS BIGINT)
       END AS qty
FROM v
