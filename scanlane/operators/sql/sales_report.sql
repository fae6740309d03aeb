WITH sold AS (
  SELECT CAST(s.ended_at AS DATE) AS date, coalesce(lower(rtrim(p.category, ' ')), 'general') AS category, s.id, l.qty, l.unit_price
  FROM cart_lines l
  JOIN products p ON p.id = l.product_id
  JOIN shop_sessions s ON lower(rtrim(s.id, ' ')) = lower(rtrim(l.session_id, ' '))
  WHERE s.status = 'completed' AND s.ended_at IS NOT NULL
)
SELECT 'day_category' AS level, date, category, CAST(sum(qty) AS BIGINT) AS units, CAST(sum(qty * unit_price) AS BIGINT) AS revenue, count(DISTINCT id) AS trips FROM sold GROUP BY date, category
UNION ALL SELECT 'day', date, NULL, sum(qty), sum(qty * unit_price), count(DISTINCT id) FROM sold GROUP BY date
UNION ALL SELECT 'category', NULL, category, sum(qty), sum(qty * unit_price), count(DISTINCT id) FROM sold GROUP BY category
UNION ALL SELECT 'all', NULL, NULL, sum(qty), sum(qty * unit_price), count(DISTINCT id) FROM sold HAVING count(*) > 0
