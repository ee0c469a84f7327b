WITH homeless AS (
    SELECT * FROM ({{located_orders}}) AS orders
    WHERE NOT EXISTS (SELECT 1 FROM shop_cities WHERE shop_cities.id = orders.city_id)
), nearest AS (
    SELECT point.id, site.id AS nearest_city_id, site.country_iso AS nearest_country_iso,
           {{great_circle_km}} AS distance_km
    FROM homeless AS point, ({{located_cities}}) AS site
    WHERE distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY point.id ORDER BY round(distance_km, 7), site.id) = 1
)
SELECT id AS order_id, nearest_city_id, nearest_country_iso, distance_km
FROM homeless
LEFT JOIN nearest USING (id)
