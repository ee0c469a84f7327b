WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', created_at) AS DATE) AS grp
    FROM shop_orders
    WHERE status = 'delivered'
), grouped_orders AS (
    SELECT * FROM shop_orders JOIN months ON created_at < grp + INTERVAL 1 MONTH
)
SELECT grp AS month, user_id, recency_days, frequency, monetary, rfm_code, segment
FROM ({{rfm_scores_by_group}})
JOIN shop_users ON user_id = id
