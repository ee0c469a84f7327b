WITH grouped_orders AS (SELECT *, country_iso AS grp FROM shop_orders WHERE grp IS NOT NULL)
SELECT grp AS country_iso, user_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       segment
FROM ({{rfm_scores_by_group}})
JOIN shop_users ON user_id = id
