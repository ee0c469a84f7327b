WITH daily AS (
    SELECT country_iso, CAST(created_at AS DATE) AS order_date, count(*) AS orders,
           CAST(ifnull(sum(total_amount), 0) AS DECIMAL(18, 2)) AS revenue
    FROM shop_orders
    WHERE status = 'delivered' AND created_at IS NOT NULL
    GROUP BY ALL
), looking_back AS (
    SELECT daily.*, daily.order_date - past.order_date AS days_ago, past.revenue AS past_revenue
    FROM daily
    JOIN daily AS past ON daily.country_iso IS NOT DISTINCT FROM past.country_iso
    WHERE days_ago BETWEEN 0 AND 364
)
SELECT country_iso, order_date, orders, revenue,
       CAST(sum(past_revenue) FILTER (days_ago < 7) AS DECIMAL(18, 2)) AS revenue_7d,
       CAST(sum(past_revenue) FILTER (days_ago < 28) AS DECIMAL(18, 2)) AS revenue_28d,
       max(past_revenue) FILTER (days_ago = 364) AS revenue_year_ago
FROM looking_back
GROUP BY ALL
