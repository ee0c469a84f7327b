SELECT order_id, user_id, city_id, country_iso, total_amount, quantity,
       order_lat AS lat, order_lon AS lon
FROM shop_order_items
JOIN shop_orders ON order_id = shop_orders.id
WHERE status = 'delivered' AND order_lat + order_lon IS NOT NULL
