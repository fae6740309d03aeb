-- Every distinct request with its kind, body format and quarantine reason.
WITH r AS (SELECT DISTINCT * FROM api_requests),
f AS (
  SELECT *,
         CASE WHEN body IS NULL OR body = '' THEN 'none'
              WHEN starts_with(content_type, 'application/x-www-form-urlencoded') THEN 'form'
              WHEN json_valid(body) AND TRY(json_type(body)) = 'OBJECT' THEN 'json'
              ELSE 'malformed' END AS body_format
  FROM r
)
SELECT request_id,
       CASE route
         WHEN 'PUT /api/sessions/:id/items' THEN 'cart_sync'
         WHEN 'POST /api/sessions/:id/checkout' THEN 'checkout'
         WHEN 'POST /api/sessions' THEN 'session_open'
         WHEN 'POST /api/auth/register' THEN 'registration'
         WHEN 'POST /api/auth/login' THEN 'login'
         WHEN 'POST /api/products' THEN 'product_create'
         WHEN 'PUT /api/products/:id' THEN 'product_update'
         WHEN 'PATCH /api/admin/alerts/:id/resolve' THEN 'alert_resolve'
         WHEN 'GET /api/products/barcode/:barcode' THEN 'barcode_lookup'
         WHEN 'GET /api/sessions/:id' THEN 'session_read'
         WHEN 'GET /api/auth/me' THEN 'profile'
         ELSE 'read' END AS kind,
       ts, received_at, caller_id, path_param, body_format,
       CASE WHEN body_format = 'malformed' THEN 'malformed_body' END AS reason
FROM f
