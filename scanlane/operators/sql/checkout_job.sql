-- Per trip reached by an accepted or bad_method checkout: status after, payments and amount added.
WITH r AS (
  SELECT DISTINCT request_id, ts, caller_id, path_param, content_type, body
  FROM api_requests WHERE route = 'POST /api/sessions/:id/checkout'
), f AS (
  SELECT *, COALESCE(starts_with(content_type, 'application/x-www-form-urlencoded'), false) AS is_form,
         COALESCE(json_valid(body) AND TRY(json_type(body)) = 'OBJECT', false) AS is_obj
  FROM r
), m AS (
  SELECT request_id, ts, caller_id, path_param,
         CASE WHEN is_form THEN url_decode(replace(regexp_extract(body, '(^|&)payment_method=([^&]*)', 2), '+', ' '))
              WHEN is_obj AND TRY(json_type(body, '$.payment_method')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN TRY(json_extract_string(body, '$.payment_method')) END AS method_sent,
         CASE WHEN is_form THEN url_decode(replace(regexp_extract(body, '(^|&)payment_phone=([^&]*)', 2), '+', ' '))
              WHEN is_obj AND TRY(json_type(body, '$.payment_phone')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN TRY(json_extract_string(body, '$.payment_phone')) END AS phone_sent
  FROM f
), trips AS (
  SELECT lower(rtrim(id, ' ')) AS k, list(id ORDER BY id)[1] AS session_id, list(user_id ORDER BY id)[1] AS user_id
  FROM shop_sessions WHERE id IS NOT NULL GROUP BY 1
), carts AS (
  SELECT DISTINCT l.session_id FROM cart_lines l JOIN products p ON p.id = l.product_id
), j AS (
  SELECT m.*, t.session_id, t.user_id, c.session_id IS NOT NULL AS has_cart, lower(rtrim(m.method_sent, ' ')) AS method
  FROM m LEFT JOIN trips t ON t.k = lower(rtrim(m.path_param, ' ')) LEFT JOIN carts c ON c.session_id = t.session_id
), judged AS (
  SELECT *,
         CASE WHEN caller_id IS NULL THEN 'unauthenticated'
              WHEN method_sent IS NULL OR method_sent = '' THEN 'method_required'
              WHEN session_id IS NULL THEN 'not_found'
              WHEN caller_id <> user_id THEN 'forbidden'
              WHEN NOT has_cart THEN 'empty_cart'
              WHEN method NOT IN ('momo', 'airtel', 'cash') THEN 'bad_method' END AS reason
  FROM j
), totals AS (
  SELECT l.session_id, SUM(l.qty * l.unit_price) AS total
  FROM cart_lines l JOIN products p ON p.id = l.product_id GROUP BY l.session_id
), events AS (
  SELECT session_id,
         arg_max(reason IS NULL, {'ts': ts, 'request_id': request_id}) AS last_ok,
         max(CASE WHEN reason IS NULL THEN ts END) AS paid_at,
         COUNT(*) FILTER (WHERE reason IS NULL) AS paid
  FROM judged WHERE reason IS NULL OR reason = 'bad_method' GROUP BY session_id
)
SELECT e.session_id,
       CASE WHEN e.last_ok THEN 'completed' ELSE 'paying' END AS status,
       COALESCE(e.paid_at, s.ended_at) AS ended_at,
       CAST(e.paid AS BIGINT) AS payments_added,
       CAST(COALESCE(e.paid * t.total, 0) AS BIGINT) AS amount_added
FROM events e JOIN shop_sessions s ON s.id = e.session_id LEFT JOIN totals t ON t.session_id = e.session_id
