WITH sales AS (
    SELECT id, CAST(ifnull(sum(amount), 0) AS DECIMAL(18, 2)) AS revenue,
           greatest(revenue, 0) AS gain
    FROM shop_products
    LEFT JOIN ({{delivered_lines}}) ON product_id = id
    GROUP BY id
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(gain) OVER best_first AS so_far,
           sum(gain) OVER () AS total
    FROM sales
    WINDOW best_first AS (ORDER BY revenue DESC, id)
)
SELECT id AS product_id, revenue, sales_rank,
       100 * so_far / nullif(100 * total, 0) AS cumulative_share,
       CASE WHEN gain > 0 AND so_far - gain < 0.80 * total THEN 'A'
            WHEN gain > 0 AND so_far - gain < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
