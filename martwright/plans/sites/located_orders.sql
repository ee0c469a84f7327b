SELECT * RENAME (order_lat AS lat, order_lon AS lon)
FROM shop_orders
WHERE abs(order_lat) <= 90 AND abs(order_lon) <= 180
