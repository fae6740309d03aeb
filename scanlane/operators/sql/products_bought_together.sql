WITH items AS (
  SELECT DISTINCT s.id AS trip, l.product_id
  FROM shop_sessions s
  JOIN cart_lines l ON lower(rtrim(s.id, ' ')) = lower(rtrim(l.session_id, ' '))
  WHERE s.status = 'completed' AND l.qty > 0 AND l.product_id IN (SELECT id FROM products)
),
total AS (SELECT count(DISTINCT trip) AS n FROM items),
single AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
  FROM items a JOIN items b ON a.trip = b.trip AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b,
  CAST(together * n AS DOUBLE) / CAST(a.baskets * b.baskets AS DOUBLE) AS lift,
  together / a.baskets AS confidence_ab, together / b.baskets AS confidence_ba
FROM pairs, total, single a, single b
WHERE a.product_id = product_a AND b.product_id = product_b AND together * 1000 >= n AND together * n > a.baskets * b.baskets
