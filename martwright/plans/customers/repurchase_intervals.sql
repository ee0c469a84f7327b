WITH purchase_dates AS (
    SELECT DISTINCT user_id, CAST(created_at AS DATE) AS bought_on FROM ({{purchases}})
), gaps AS (
    SELECT *, bought_on - lag(bought_on) OVER (PARTITION BY user_id ORDER BY bought_on) AS gap,
           max(bought_on) OVER () + 1 - bought_on AS age
    FROM purchase_dates
)
SELECT user_id, CAST(count(*) AS INTEGER) AS purchase_days, median(gap) AS median_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, CAST(min(age) AS INTEGER) AS recency_days,
       recency_days > max_gap_days AS overdue
FROM gaps
GROUP BY user_id
HAVING count(*) >= 2
