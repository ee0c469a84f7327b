WITH contents AS (
    SELECT DISTINCT order_id, product_id FROM ({{delivered_lines}}) WHERE product_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS n, greatest(5, n / 50000) AS needed FROM contents
), twos AS (
    SELECT order_id, a.product_id AS product_a, b.product_id AS product_b
    FROM contents AS a
    JOIN contents AS b USING (order_id)
    WHERE product_a < product_b
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b) >= (SELECT needed FROM total)
), threes AS (
    SELECT twos.*, product_id AS product_c
    FROM twos
    JOIN contents USING (order_id)
    WHERE product_b < product_c
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b, product_c)
        >= (SELECT needed FROM total)
), bundles AS (
    SELECT *, NULL AS product_d FROM threes
    UNION ALL
    SELECT threes.*, product_id
    FROM threes
    JOIN contents USING (order_id)
    WHERE product_c < product_id
)
SELECT product_a, product_b, product_c, product_d, count(*) AS baskets,
       baskets / (SELECT n FROM total) AS support
FROM bundles
GROUP BY product_a, product_b, product_c, product_d
HAVING baskets >= (SELECT needed FROM total)
