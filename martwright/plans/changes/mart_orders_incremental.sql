SELECT orders.id AS order_id, user_id, email, full_name, status,
       status = 'delivered' AS is_delivered, total_amount,
       CAST(created_at AS DATE) AS order_date, created_at, city_id,
       (SELECT name FROM shop_cities WHERE id = city_id) AS city_name,
       country_iso, name AS country_name, order_lat, order_lon
FROM ({{orders_incremental_merge}}) AS orders
JOIN shop_users ON user_id = shop_users.id
LEFT JOIN shop_countries ON country_iso = iso_code
