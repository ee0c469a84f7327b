SELECT date_trunc('hour', created_at) AS hour_start, country_iso, count(*) AS orders,
       count(*) FILTER (status = 'delivered') AS delivered_orders,
       CAST(ifnull(sum(total_amount) FILTER (status = 'delivered'), 0) AS DECIMAL(18, 2))
           AS delivered_revenue
FROM shop_orders
WHERE created_at IS NOT NULL
GROUP BY ALL
