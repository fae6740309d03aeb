-- Live trips with an owner; each cart is totalled before it meets its trip.
WITH cart AS (
  SELECT session_id, COUNT(*) AS lines, SUM(qty * unit_price) AS worth
  FROM cart_lines GROUP BY session_id
), heft AS (
  SELECT session_id, SUM(qty * weight_kg) AS kg
  FROM cart_lines INNER JOIN (SELECT id AS product_id, weight_kg FROM products) USING (product_id)
  GROUP BY session_id
), live AS (
  FROM shop_sessions SELECT * EXCLUDE (ended_at) WHERE status = 'active' OR status = 'paying'
)
SELECT live.id, live.status, live.started_at, owner.full_name, owner.phone,
       IFNULL(cart.lines, 0)::BIGINT AS item_count,
       IFNULL(cart.worth, 0)::BIGINT AS cart_total,
       IFNULL(heft.kg, 0)::DECIMAL(38,3) AS cart_weight
FROM live
INNER JOIN accounts AS owner ON owner.id = live.user_id
LEFT JOIN cart ON cart.session_id = live.id
LEFT JOIN heft ON heft.session_id = live.id
