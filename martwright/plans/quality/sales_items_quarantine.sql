SELECT items.id AS order_item_id, order_id, user_id, product_id,
       CAST(quantity * unit_price AS DECIMAL(18, 2)) AS line_amount,
       CASE WHEN shop_orders.id IS NULL THEN 'unknown_order'
            WHEN shop_users.id IS NULL THEN 'unknown_user'
            ELSE 'unknown_product' END AS reason
FROM shop_order_items AS items
LEFT JOIN shop_orders ON order_id = shop_orders.id
LEFT JOIN shop_users ON user_id = shop_users.id
WHERE items.id NOT IN (SELECT order_item_id FROM ({{mart_sales_items}}))
