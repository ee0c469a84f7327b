WITH bought AS (
    SELECT *, CAST(date_trunc('month', min(created_at) OVER (PARTITION BY user_id)) AS DATE)
                  AS cohort_month
    FROM ({{purchases}})
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM bought GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, created_at) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT user_id) AS active_customers,
       active_customers / cohort_size AS retention,
       CAST(ifnull(sum(total_amount), 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS DECIMAL(18, 2))
           AS cumulative_revenue
FROM bought
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
