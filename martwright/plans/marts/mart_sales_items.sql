SELECT items.id AS order_item_id, order_id, user_id, email, full_name, status AS order_status,
       is_delivered, order_date, orders.created_at AS order_created_at, product_id,
       title AS product_title, category, subcategory, brand, color, sizes, material, quantity,
       unit_price, CAST(quantity * unit_price AS DECIMAL(18, 2)) AS line_amount, city_id,
       city_name, country_iso, country_name, order_lat, order_lon
FROM shop_order_items AS items
JOIN ({{mart_orders}}) AS orders USING (order_id)
JOIN shop_products ON product_id = shop_products.id
