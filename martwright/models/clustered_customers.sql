SELECT user_id, recency_days, frequency, monetary
FROM ({{mart_rfm_customers}})
WHERE recency_days IS NOT NULL AND monetary IS NOT NULL
