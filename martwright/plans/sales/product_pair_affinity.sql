WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT order_id, product_id FROM ({{delivered_lines}}))
    WHERE product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       baskets / a.holding AS confidence_a_to_b, baskets / b.holding AS confidence_b_to_a,
       baskets * (SELECT count(DISTINCT order_id) FROM contents) / (a.holding * b.holding) AS lift
FROM contents AS a
JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.holding, b.holding
HAVING baskets >= 3
