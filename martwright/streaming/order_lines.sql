SELECT items.id AS order_item_id, order_id, product_id, quantity,
       CAST(quantity * unit_price AS DECIMAL(18, 2)) AS line_amount, user_id,
       status AS order_status, CAST(created_at AS DATE) AS order_date
FROM shop_order_items AS items
JOIN shop_orders ON order_id = shop_orders.id
