SELECT city_id, count(*) AS delivered_orders, count(DISTINCT user_id) AS customers,
       CAST(ifnull(sum(total_amount), 0) AS DECIMAL(18, 2)) AS revenue
FROM ({{orders_incremental_merge}})
WHERE status = 'delivered'
GROUP BY city_id
