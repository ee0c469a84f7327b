SELECT country_iso,
       CASE WHEN order_lat + order_lon IS NULL THEN 'no_coordinates'
            WHEN NOT EXISTS (FROM shop_order_items WHERE order_id = placed.id) THEN 'no_lines'
            WHEN NOT EXISTS (FROM shop_countries WHERE iso_code = placed.country_iso)
                THEN 'unknown_country'
            WHEN NOT EXISTS (FROM shop_cities WHERE id = placed.city_id) THEN 'unknown_city'
            ELSE 'counted' END AS outcome,
       count(*) AS orders, CAST(ifnull(sum(total_amount), 0) AS DECIMAL(18, 2)) AS revenue
FROM shop_orders AS placed
WHERE status = 'delivered'
GROUP BY country_iso, outcome
