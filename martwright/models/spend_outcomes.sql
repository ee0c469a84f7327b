SELECT user_id,
       CAST(ifnull(sum(total_amount) FILTER (created_at < '2025-10-01'), 0) AS DECIMAL(18, 2))
           AS past_spend,
       CAST(ifnull(sum(total_amount) FILTER (created_at >= '2025-10-01'), 0) AS DECIMAL(18, 2))
           AS actual_spend
FROM ({{purchases}})
WHERE created_at < '2025-12-30'
GROUP BY user_id
HAVING min(created_at) < '2025-10-01'
