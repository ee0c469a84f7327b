WITH grouped_orders AS (SELECT *, 0 AS grp FROM shop_orders)
SELECT user_id, email, full_name, analysis_date, last_order_at, recency_days, frequency, monetary,
       r_score, f_score, m_score, rfm_code, segment
FROM ({{rfm_scores_by_group}})
JOIN shop_users ON user_id = id
