WITH sold AS (
    SELECT *, amount / sum(amount) OVER (PARTITION BY order_id) AS part
    FROM ({{delivered_lines}})
    WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0
)
SELECT product_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (return_count > 0) AS returned_orders,
       CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue, ifnull(sum(part * refunded), 0) AS refund,
       refund / revenue AS refund_rate
FROM sold
LEFT JOIN ({{returns_per_order}}) USING (order_id)
GROUP BY product_id
