-- The 20 products with the most units in live carts (exact sums).
SELECT l.product_id, CAST(SUM(l.qty) AS BIGINT) AS est_units
FROM cart_lines l WHERE l.session_id IN (SELECT id FROM shop_sessions WHERE status IN ('active', 'paying'))
GROUP BY l.product_id ORDER BY est_units DESC, l.product_id LIMIT 20
