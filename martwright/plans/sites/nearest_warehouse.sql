WITH nearest AS (
    SELECT point.id, site.id AS warehouse_id, {{great_circle_km}} AS distance_km
    FROM ({{located_orders}}) AS point, wms_warehouses AS site
    WHERE is_active AND abs(site.lat) <= 90 AND abs(site.lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY point.id ORDER BY round(distance_km, 7), site.id) = 1
)
SELECT id AS order_id, warehouse_id, distance_km
FROM shop_orders
LEFT JOIN nearest USING (id)
