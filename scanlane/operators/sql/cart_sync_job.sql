-- Per trip decided by a sync: its new cart's figures and the weight alerts its syncs raised.
WITH r AS (
  SELECT DISTINCT request_id, ts, caller_id, path_param, body FROM api_requests WHERE route = 'PUT /api/sessions/:id/items'
), o AS (
  SELECT *, CASE WHEN json_valid(body) AND TRY(json_type(body)) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
                 THEN json_extract(body, '$.items') END AS items
  FROM r
), e AS (
  SELECT request_id, items, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS position FROM o WHERE items IS NOT NULL
), v AS (
  SELECT request_id, position,
         json_extract(items, '$[' || position || '].product_id') AS pid,
         json_extract(items, '$[' || position || '].qty') AS q
  FROM e
), lines AS (
  SELECT request_id, position,
         CASE WHEN json_type(pid) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(pid AS VARCHAR) AS BIGINT)
              WHEN json_type(pid) = 'VARCHAR' AND regexp_full_match(pid ->> '$', '-?[0-9]+') THEN TRY_CAST(pid ->> '$' AS BIGINT)
         END AS product_id,
         CASE WHEN json_type(q) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(q AS VARCHAR) AS BIGINT)
              WHEN json_type(q) = 'VARCHAR' AND regexp_full_match(q ->> '$', '-?[0-9]+') THEN TRY_CAST(q ->> '$' AS BIGINT)
         END AS qty
  FROM v
), bad AS (
  SELECT request_id,
         bool_or(product_id IS NULL OR product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
                 OR qty IS NULL OR qty < 0) AS bad_element,
         COUNT(product_id) AS ids, COUNT(DISTINCT product_id) AS distinct_ids
  FROM lines GROUP BY request_id
), trips AS (
  SELECT lower(rtrim(id, ' ')) AS k, list(id ORDER BY id)[1] AS session_id,
         list(user_id ORDER BY id)[1] AS user_id, list(status ORDER BY id)[1] AS status
  FROM shop_sessions WHERE id IS NOT NULL GROUP BY 1
), judged AS (
  SELECT o.request_id, o.ts, t.session_id, CAST(json_array_length(o.items) AS INTEGER) AS line_count,
         CASE WHEN o.caller_id IS NULL THEN 'unauthenticated'
              WHEN o.items IS NULL THEN 'items_required'
              WHEN t.session_id IS NULL THEN 'not_found'
              WHEN o.caller_id <> t.user_id THEN 'forbidden'
              WHEN t.status IS DISTINCT FROM 'active' THEN 'not_active'
              WHEN COALESCE(b.bad_element, false) OR b.ids > b.distinct_ids THEN 'bad_line' END AS reason
  FROM o LEFT JOIN trips t ON t.k = lower(rtrim(o.path_param, ' ')) LEFT JOIN bad b ON b.request_id = o.request_id
)
, last AS (
  SELECT session_id, arg_max({'request_id': request_id, 'reason': reason, 'ts': ts}, {'ts': ts, 'request_id': request_id}) AS w
  FROM judged WHERE reason IS NULL OR reason = 'bad_line' GROUP BY session_id
), new_lines AS (
  SELECT last.session_id, l.product_id, l.qty, CAST(COALESCE(p.price, 0) AS BIGINT) AS unit_price
  FROM last JOIN lines l ON l.request_id = last.w.request_id LEFT JOIN products p ON p.id = l.product_id
  WHERE last.w.reason IS NULL
), weights AS (
  SELECT j.request_id, j.session_id,
         COALESCE((SELECT SUM(l.qty * p.weight_kg) FROM lines l JOIN products p ON p.id = l.product_id
                   WHERE l.request_id = j.request_id), 0) AS w
  FROM judged j WHERE j.reason IS NULL
)
SELECT last.session_id,
       CAST((SELECT COUNT(*) FROM new_lines n WHERE n.session_id = last.session_id) AS BIGINT) AS line_count,
       CAST(COALESCE((SELECT SUM(n.qty * n.unit_price) FROM new_lines n WHERE n.session_id = last.session_id), 0) AS BIGINT) AS cart_total,
       CAST(COALESCE((SELECT SUM(n.qty * p.weight_kg) FROM new_lines n JOIN products p ON p.id = n.product_id
                      WHERE n.session_id = last.session_id), 0) AS DECIMAL(38,3)) AS cart_weight,
       CAST((SELECT COUNT(*) FROM weights x WHERE x.session_id = last.session_id AND x.w > 5) AS BIGINT) AS alerts_raised
FROM last
