SELECT user_id, last_order_at, recency_days, frequency, monetary, rfm_code, segment
FROM ({{mart_rfm_customers}})
