WITH sales AS (
    SELECT country_iso, CAST(date_trunc('month', ordered_at) AS DATE) AS month, product_id,
           title AS product_title, CAST(ifnull(sum(quantity), 0) AS BIGINT) AS units,
           CAST(ifnull(sum(amount), 0) AS DECIMAL(18, 2)) AS revenue
    FROM ({{delivered_lines}})
    JOIN shop_products ON product_id = id
    WHERE country_iso IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT country_iso, month, CAST(row_number() OVER best_first AS INTEGER) AS sales_rank, product_id,
       product_title, units, revenue
FROM sales
WINDOW best_first AS (PARTITION BY country_iso, month ORDER BY revenue DESC, product_id)
QUALIFY sales_rank <= 10
