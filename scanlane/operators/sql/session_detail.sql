-- Each trip with an owner: header, lines of known products in scan order, and totals.
SELECT s.id, s.user_id, s.status, s.started_at, s.ended_at, a.full_name, a.phone,
       COALESCE(
         (SELECT list({'product_id': l.product_id, 'qty': l.qty, 'unit_price': l.unit_price, 'scanned_at': l.scanned_at,
                       'name': p.name, 'emoji': p.emoji, 'weight_kg': p.weight_kg, 'barcode': p.barcode,
                       'age_restricted': p.age_restricted} ORDER BY l.scanned_at NULLS FIRST, l.product_id, l.id)
          FROM cart_lines l JOIN products p ON p.id = l.product_id WHERE l.session_id = s.id),
         []) AS items,
       CAST(COALESCE((SELECT SUM(l.qty * l.unit_price) FROM cart_lines l JOIN products p ON p.id = l.product_id
                      WHERE l.session_id = s.id), 0) AS BIGINT) AS total,
       CAST(COALESCE((SELECT SUM(l.qty * p.weight_kg) FROM cart_lines l JOIN products p ON p.id = l.product_id
                      WHERE l.session_id = s.id), 0) AS DECIMAL(38,3)) AS total_weight
FROM shop_sessions s JOIN accounts a ON a.id = s.user_id
