-- Catalog rows with declared defaults filled where null.
SELECT id, code, barcode, name, COALESCE(emoji, '🛒') AS emoji, price,
       COALESCE(weight_kg, CAST(0 AS DECIMAL(6,3))) AS weight_kg, COALESCE(category, 'General') AS category,
       COALESCE(age_restricted, false) AS age_restricted, COALESCE(in_stock, true) AS in_stock,
       COALESCE(updated_at, created_at) AS updated_at
FROM products
