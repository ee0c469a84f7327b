SELECT orders.id AS order_id, total_amount, count(items.id) AS line_count,
       CAST(ifnull(sum(quantity * unit_price), 0) AS DECIMAL(18, 2)) AS lines_total,
       CAST(total_amount - lines_total AS DECIMAL(18, 2)) AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN total_amount IS NULL THEN 'null_total'
            WHEN count(quantity * unit_price) < line_count THEN 'incomplete_line'
            WHEN difference <> 0 THEN 'mismatch' END AS issue
FROM shop_orders AS orders
LEFT JOIN shop_order_items AS items ON items.order_id = orders.id
GROUP BY orders.id, total_amount
HAVING issue IS NOT NULL
