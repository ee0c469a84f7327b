SELECT segment, count(*) AS customers, CAST(sum(frequency) AS BIGINT) AS orders,
       CAST(ifnull(sum(monetary), 0) AS DECIMAL(18, 2)) AS revenue,
       customers / sum(customers) OVER () AS customer_share,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       avg(recency_days) AS mean_recency_days,
       median(CAST(monetary * 100 AS BIGINT)) / 100 AS median_monetary
FROM ({{mart_rfm_customers}})
GROUP BY segment
