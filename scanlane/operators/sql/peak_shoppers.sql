WITH trips AS (SELECT epoch_us(started_at) AS s, epoch_us(ended_at) AS e FROM shop_sessions WHERE ended_at > started_at),
moments AS (
  SELECT s AS moment FROM trips
  UNION
  SELECT unnest(range(s // 86400000000 + 1, (e - 1) // 86400000000 + 1)) * 86400000000 FROM trips
),
counted AS (SELECT moment, count(*) AS n FROM moments JOIN trips ON s <= moment AND moment < e GROUP BY moment)
SELECT CAST(make_timestamp(moment) AS DATE) AS date, n AS peak, make_timestamp(moment) AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY moment // 86400000000 ORDER BY n DESC, moment) = 1
