WITH priced AS (
    SELECT lower(trim(category, ' ')) AS category, unit_price < price AS discounted,
           ln(CAST(unit_price * 100 AS BIGINT) / CAST(price * 100 AS BIGINT)) AS x,
           ln(quantity) AS y
    FROM ({{delivered_lines}})
    JOIN shop_products ON product_id = id
    WHERE quantity > 0 AND unit_price > 0 AND price > 0
)
SELECT category, count(*) AS line_count, count(*) FILTER (discounted) AS discounted_lines,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS elasticity,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM priced
GROUP BY category
