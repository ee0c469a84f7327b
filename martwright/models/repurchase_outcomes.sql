SELECT user_id, count(*) FILTER (created_at < '2025-10-01') AS past_orders,
       bool_or(created_at >= '2025-10-01' AND created_at < '2025-12-30') AS repurchased
FROM ({{purchases}})
GROUP BY user_id
HAVING past_orders > 0
