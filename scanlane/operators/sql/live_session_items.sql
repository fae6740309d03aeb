-- Each live trip's cart of known products, ordered by product id then line id.
SELECT s.id AS session_id,
       COALESCE(
         (SELECT list({'product_id': l.product_id, 'qty': l.qty, 'unit_price': l.unit_price,
                       'name': p.name, 'emoji': p.emoji, 'weight_kg': p.weight_kg} ORDER BY l.product_id, l.id)
          FROM cart_lines l JOIN products p ON p.id = l.product_id WHERE l.session_id = s.id),
         []) AS items
FROM shop_sessions s WHERE s.status IN ('active', 'paying')
