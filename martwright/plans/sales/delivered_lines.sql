SELECT order_id, product_id, quantity, unit_price, quantity * unit_price AS amount, user_id,
       country_iso, created_at AS ordered_at
FROM shop_order_items
JOIN shop_orders ON order_id = shop_orders.id
WHERE status = 'delivered'
