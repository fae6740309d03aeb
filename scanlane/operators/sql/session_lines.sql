-- Cart lines of known products with the product's current details.
SELECT l.id AS line_id, l.session_id, l.product_id, l.qty, l.unit_price, l.scanned_at,
       p.name, p.emoji, p.weight_kg, p.barcode, p.age_restricted
FROM cart_lines l JOIN products p ON p.id = l.product_id
