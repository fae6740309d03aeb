-- Key values held by two or more rows (strings compared lower-cased without trailing spaces).
SELECT 'accounts.id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS occurrences FROM accounts WHERE id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'accounts.phone', lower(rtrim(phone, ' ')), COUNT(*) FROM accounts WHERE phone IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'products.id', CAST(id AS VARCHAR), COUNT(*) FROM products WHERE id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'products.code', lower(rtrim(code, ' ')), COUNT(*) FROM products WHERE code IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'products.barcode', lower(rtrim(barcode, ' ')), COUNT(*) FROM products WHERE barcode IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_sessions.id', lower(rtrim(id, ' ')), COUNT(*) FROM shop_sessions WHERE id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'cart_lines.id', CAST(id AS VARCHAR), COUNT(*) FROM cart_lines WHERE id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'cart_lines (session_id, product_id)', lower(rtrim(session_id, ' ')) || '|' || CAST(product_id AS VARCHAR), COUNT(*)
  FROM cart_lines WHERE session_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'payments.id', lower(rtrim(id, ' ')), COUNT(*) FROM payments WHERE id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'alerts.id', CAST(id AS VARCHAR), COUNT(*) FROM alerts WHERE id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
