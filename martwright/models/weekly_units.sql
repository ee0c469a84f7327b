WITH product_weeks AS (
    SELECT id, DATE '2025-11-10' + unnest([0, 7, 14, 21]) AS week_start FROM shop_products
)
SELECT id AS product_id, week_start, CAST(ifnull(sum(quantity), 0) AS BIGINT) AS actual_units
FROM product_weeks
LEFT JOIN ({{delivered_lines}})
    ON product_id = id AND date_trunc('week', ordered_at) = week_start AND quantity > 0
GROUP BY id, week_start
