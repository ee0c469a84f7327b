WITH both_sides AS (
    SELECT true AS is_raw, created_at, status, total_amount FROM shop_orders
    UNION ALL
    SELECT false, created_at, status, total_amount FROM ({{mart_orders}})
), amounts AS (
    SELECT *, if(status = 'delivered', ifnull(total_amount, 0), 0) AS amount FROM both_sides
)
SELECT CAST(created_at AS DATE) AS order_date, count(*) FILTER (is_raw) AS raw_orders,
       count(*) FILTER (NOT is_raw) AS mart_rows,
       CAST(sum(if(is_raw, amount, 0)) AS DECIMAL(18, 2)) AS raw_revenue,
       CAST(sum(if(is_raw, 0, amount)) AS DECIMAL(18, 2)) AS mart_revenue,
       raw_orders = mart_rows AND raw_revenue = mart_revenue AS passed
FROM amounts
GROUP BY order_date
