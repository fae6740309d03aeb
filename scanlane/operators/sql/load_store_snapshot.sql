-- Rows per store table.
SELECT 'accounts' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM accounts
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'shop_sessions', COUNT(*) FROM shop_sessions
UNION ALL SELECT 'cart_lines', COUNT(*) FROM cart_lines
UNION ALL SELECT 'payments', COUNT(*) FROM payments
UNION ALL SELECT 'alerts', COUNT(*) FROM alerts
