-- Per cart with a known product: line count, money and weight totals.
SELECT l.session_id, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(l.qty * l.unit_price) AS BIGINT) AS total,
       CAST(COALESCE(SUM(l.qty * p.weight_kg), 0) AS DECIMAL(38,3)) AS total_weight
FROM cart_lines l JOIN products p ON p.id = l.product_id
GROUP BY l.session_id
