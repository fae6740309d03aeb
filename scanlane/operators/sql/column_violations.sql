-- Every stored value that breaks a NOT NULL, enum, unsigned range or length rule.
WITH f AS (
  SELECT 'accounts' AS t, CAST(id AS VARCHAR) AS k, 'full_name' AS c, 'not_null' AS r, full_name IS NULL AS bad FROM accounts
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'phone', 'not_null', phone IS NULL FROM accounts
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'role', 'enum', role NOT IN ('shopper', 'admin') FROM accounts
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'full_name', 'length', length(full_name) > 100 FROM accounts
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'phone', 'length', length(phone) > 20 FROM accounts
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'code', 'not_null', code IS NULL FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'barcode', 'not_null', barcode IS NULL FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'name', 'not_null', name IS NULL FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'price', 'not_null', price IS NULL FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'weight_kg', 'not_null', weight_kg IS NULL FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'price', 'range', price < 0 OR price > 4294967295 FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'code', 'length', length(code) > 30 FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'barcode', 'length', length(barcode) > 50 FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'name', 'length', length(name) > 150 FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'emoji', 'length', length(emoji) > 10 FROM products
  UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'category', 'length', length(category) > 60 FROM products
  UNION ALL SELECT 'shop_sessions', id, 'user_id', 'not_null', user_id IS NULL FROM shop_sessions
  UNION ALL SELECT 'shop_sessions', id, 'status', 'enum', status NOT IN ('active', 'paying', 'completed', 'abandoned') FROM shop_sessions
  UNION ALL SELECT 'shop_sessions', id, 'user_id', 'range', user_id < 0 OR user_id > 4294967295 FROM shop_sessions
  UNION ALL SELECT 'shop_sessions', id, 'id', 'length', length(id) > 36 FROM shop_sessions
  UNION ALL SELECT 'cart_lines', CAST(id AS VARCHAR), 'session_id', 'not_null', session_id IS NULL FROM cart_lines
  UNION ALL SELECT 'cart_lines', CAST(id AS VARCHAR), 'product_id', 'not_null', product_id IS NULL FROM cart_lines
  UNION ALL SELECT 'cart_lines', CAST(id AS VARCHAR), 'qty', 'not_null', qty IS NULL FROM cart_lines
  UNION ALL SELECT 'cart_lines', CAST(id AS VARCHAR), 'unit_price', 'not_null', unit_price IS NULL FROM cart_lines
  UNION ALL SELECT 'cart_lines', CAST(id AS VARCHAR), 'qty', 'range', qty < 0 OR qty > 4294967295 FROM cart_lines
  UNION ALL SELECT 'cart_lines', CAST(id AS VARCHAR), 'unit_price', 'range', unit_price < 0 OR unit_price > 4294967295 FROM cart_lines
  UNION ALL SELECT 'cart_lines', CAST(id AS VARCHAR), 'product_id', 'range', product_id < 0 OR product_id > 4294967295 FROM cart_lines
  UNION ALL SELECT 'cart_lines', CAST(id AS VARCHAR), 'session_id', 'length', length(session_id) > 36 FROM cart_lines
  UNION ALL SELECT 'payments', id, 'session_id', 'not_null', session_id IS NULL FROM payments
  UNION ALL SELECT 'payments', id, 'user_id', 'not_null', user_id IS NULL FROM payments
  UNION ALL SELECT 'payments', id, 'total_amount', 'not_null', total_amount IS NULL FROM payments
  UNION ALL SELECT 'payments', id, 'total_weight', 'not_null', total_weight IS NULL FROM payments
  UNION ALL SELECT 'payments', id, 'payment_method', 'not_null', payment_method IS NULL FROM payments
  UNION ALL SELECT 'payments', id, 'payment_method', 'enum', payment_method NOT IN ('momo', 'airtel', 'cash') FROM payments
  UNION ALL SELECT 'payments', id, 'status', 'enum', status NOT IN ('pending', 'success', 'failed') FROM payments
  UNION ALL SELECT 'payments', id, 'total_amount', 'range', total_amount < 0 OR total_amount > 4294967295 FROM payments
  UNION ALL SELECT 'payments', id, 'user_id', 'range', user_id < 0 OR user_id > 4294967295 FROM payments
  UNION ALL SELECT 'payments', id, 'id', 'length', length(id) > 36 FROM payments
  UNION ALL SELECT 'payments', id, 'session_id', 'length', length(session_id) > 36 FROM payments
  UNION ALL SELECT 'payments', id, 'payment_phone', 'length', length(payment_phone) > 20 FROM payments
  UNION ALL SELECT 'alerts', CAST(id AS VARCHAR), 'title', 'not_null', title IS NULL FROM alerts
  UNION ALL SELECT 'alerts', CAST(id AS VARCHAR), 'type', 'enum', type NOT IN ('price_mismatch', 'age_restricted', 'weight_exceeded', 'system') FROM alerts
  UNION ALL SELECT 'alerts', CAST(id AS VARCHAR), 'session_id', 'length', length(session_id) > 36 FROM alerts
  UNION ALL SELECT 'alerts', CAST(id AS VARCHAR), 'icon', 'length', length(icon) > 10 FROM alerts
  UNION ALL SELECT 'alerts', CAST(id AS VARCHAR), 'title', 'length', length(title) > 200 FROM alerts
  UNION ALL SELECT 'alerts', CAST(id AS VARCHAR), 'detail', 'length', length(detail) > 500 FROM alerts
)
SELECT t AS table_name, k AS row_key, c AS column_name, r AS rule FROM f WHERE bad
