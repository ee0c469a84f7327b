WITH mix AS (
    SELECT segment, category, count(DISTINCT user_id) AS buyers,
           CAST(ifnull(sum(quantity), 0) AS BIGINT) AS units,
           CAST(ifnull(sum(amount), 0) AS DECIMAL(18, 2)) AS revenue
    FROM ({{delivered_lines}})
    JOIN ({{mart_rfm_customers}}) USING (user_id)
    JOIN shop_products ON product_id = id
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY segment), 0) AS revenue_share,
       revenue_share / nullif(
           sum(revenue) OVER (PARTITION BY category) / nullif(sum(revenue) OVER (), 0), 0
       ) AS lift
FROM mix
