SELECT id AS product_id, category, CAST(ifnull(sum(quantity), 0) / 8 AS DOUBLE) AS mean
FROM shop_products
LEFT JOIN ({{delivered_lines}})
    ON product_id = id AND quantity > 0 AND ordered_at >= '2025-09-15' AND ordered_at < '2025-11-10'
GROUP BY ALL
