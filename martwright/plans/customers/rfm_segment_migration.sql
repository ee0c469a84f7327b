WITH earlier AS (
    WITH grouped_orders AS (SELECT *, 0 AS grp FROM shop_orders WHERE created_at < '2025-10-01')
    SELECT * FROM ({{rfm_scores_by_group}})
)
SELECT earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS customers,
       customers / sum(customers) OVER (PARTITION BY from_segment) AS share_of_from,
       CAST(sum(ifnull(later.monetary, 0) - ifnull(earlier.monetary, 0)) AS DECIMAL(18, 2))
           AS monetary_change
FROM ({{mart_rfm_customers}}) AS later
LEFT JOIN earlier USING (user_id)
GROUP BY from_segment, to_segment
