WITH paid AS (
  SELECT user_id, CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week, total_amount
  FROM payments WHERE status = 'success' AND created_at IS NOT NULL
),
shoppers AS (SELECT user_id, min(week) AS cohort_week FROM paid GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM shoppers GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, any_value(cohort_size) AS cohort_size,
  count(DISTINCT user_id) AS shoppers, CAST(sum(total_amount) AS BIGINT) AS revenue
FROM paid JOIN shoppers USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week
