WITH grouped_orders AS (SELECT *, 0 AS grp FROM shop_orders)
SELECT user_id, analysis_date, recency_days, frequency, monetary,
       more_recent / others AS recency_rank, less_frequent / others AS frequency_rank,
       spent_less / others AS monetary_rank
FROM ({{rfm_scores_by_group}})
