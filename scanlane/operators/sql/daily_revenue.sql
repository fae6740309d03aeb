-- Successful payments per UTC day from 2026-11-23 00:00 UTC onward.
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(SUM(total_amount) AS BIGINT) AS revenue
FROM payments
WHERE status = 'success' AND created_at >= TIMESTAMPTZ '2026-11-23 00:00:00+00'
GROUP BY 1
