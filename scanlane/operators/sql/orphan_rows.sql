-- Child rows whose non-null foreign key has no parent (trip ids ignore case and trailing spaces).
SELECT 'shop_sessions' AS table_name, CAST(id AS VARCHAR) AS row_key, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS missing_value
FROM shop_sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'cart_lines', CAST(id AS VARCHAR), 'session_id', session_id FROM cart_lines
WHERE session_id IS NOT NULL AND lower(rtrim(session_id, ' ')) NOT IN (SELECT lower(rtrim(id, ' ')) FROM shop_sessions WHERE id IS NOT NULL)
UNION ALL
SELECT 'cart_lines', CAST(id AS VARCHAR), 'product_id', CAST(product_id AS VARCHAR) FROM cart_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL
SELECT 'payments', CAST(id AS VARCHAR), 'session_id', session_id FROM payments
WHERE session_id IS NOT NULL AND lower(rtrim(session_id, ' ')) NOT IN (SELECT lower(rtrim(id, ' ')) FROM shop_sessions WHERE id IS NOT NULL)
UNION ALL
SELECT 'payments', CAST(id AS VARCHAR), 'user_id', CAST(user_id AS VARCHAR) FROM payments
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
