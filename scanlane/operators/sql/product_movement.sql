-- Units in live carts and units/revenue of trips completed on 2026-11-30 (UTC), per product.
WITH trips AS (
  SELECT id,
         CASE WHEN status IN ('active', 'paying') THEN 'live'
              WHEN status = 'completed'
                   AND ended_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00'
                   AND ended_at <  TIMESTAMPTZ '2026-12-01 00:00:00+00' THEN 'sold' END AS state
  FROM shop_sessions
), moved AS (
  SELECT l.product_id,
         CAST(COALESCE(SUM(CASE WHEN t.state = 'live' THEN l.qty END), 0) AS BIGINT) AS active_qty,
         CAST(COALESCE(SUM(CASE WHEN t.state = 'sold' THEN l.qty END), 0) AS BIGINT) AS sold_qty,
         CAST(COALESCE(SUM(CASE WHEN t.state = 'sold' THEN l.qty * l.unit_price END), 0) AS BIGINT) AS revenue
  FROM cart_lines l JOIN trips t ON l.session_id = t.id
  WHERE t.state IS NOT NULL
  GROUP BY l.product_id
)
SELECT p.id, p.name, p.emoji, p.price, m.active_qty, m.sold_qty, m.revenue
FROM products p JOIN moved m ON p.id = m.product_id
WHERE m.active_qty > 0 OR m.sold_qty > 0
