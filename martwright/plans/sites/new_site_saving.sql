WITH wins AS (
    SELECT site.id, total_amount, distance_km - ({{great_circle_km}}) AS saved
    FROM ({{demand_orders}}) AS point
    JOIN ({{nearest_warehouse}}) ON order_id = point.id,
    ({{located_cities}}) AS site
    WHERE saved > 0.001
)
SELECT id AS city_id, count(saved) AS orders_won,
       CAST(ifnull(sum(total_amount), 0) AS DECIMAL(18, 2)) AS revenue_won,
       ifnull(sum(saved), 0) AS km_saved
FROM ({{located_cities}})
LEFT JOIN wins USING (id)
WHERE EXISTS (SELECT 1 FROM wms_warehouses WHERE is_active AND abs(lat) <= 90 AND abs(lon) <= 180)
GROUP BY id
