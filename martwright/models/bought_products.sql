SELECT DISTINCT user_id, product_id, ordered_at < '2025-10-01' AS before_cutoff
FROM ({{delivered_lines}})
JOIN shop_products ON product_id = id
WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL
