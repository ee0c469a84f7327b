SELECT CAST(3 - bit_count(grouping(category, subcategory, brand)) AS INTEGER) AS depth,
       category, subcategory, brand, count(*) AS line_count, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS customers, CAST(ifnull(sum(quantity), 0) AS BIGINT) AS units,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(18, 2)) AS revenue
FROM ({{delivered_lines}})
JOIN shop_products ON product_id = id
GROUP BY ROLLUP (category, subcategory, brand)
