WITH items AS (
    SELECT * FROM (
        SELECT * RENAME (id AS order_item_id) FROM shop_order_items
        UNION ALL BY NAME
        SELECT * FROM shop_order_item_changes
    )
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op IS DISTINCT FROM 'delete'
)
SELECT order_item_id, order_id, user_id, email, full_name, status AS order_status,
       is_delivered, order_date, orders.created_at AS order_created_at, product_id,
       title AS product_title, category, subcategory, brand, color, sizes, material, quantity,
       unit_price, CAST(quantity * unit_price AS DECIMAL(18, 2)) AS line_amount, city_id,
       city_name, country_iso, country_name, order_lat, order_lon
FROM items
JOIN ({{mart_orders_incremental}}) AS orders USING (order_id)
JOIN shop_products ON product_id = shop_products.id
