SELECT country_iso, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders,
       count(DISTINCT user_id) AS customers
FROM ({{purchases}})
WHERE country_iso IS NOT NULL
GROUP BY CUBE (1, 2)
HAVING orders > 0
