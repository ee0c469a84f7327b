SELECT site.id AS warehouse_id, nearest.warehouse_id AS nearest_warehouse_id, count(*) AS shipments,
       sum({{great_circle_km}}) AS actual_km, sum(distance_km) AS nearest_km,
       CAST(ifnull(sum(total_cost), 0) AS DECIMAL(18, 2)) AS shipping_cost
FROM wms_shipments
JOIN ({{nearest_warehouse}}) AS nearest USING (order_id)
JOIN ({{located_orders}}) AS point ON order_id = point.id
JOIN wms_warehouses AS site ON wms_shipments.warehouse_id = site.id
WHERE distance_km IS NOT NULL AND abs(site.lat) <= 90 AND abs(site.lon) <= 180
GROUP BY ALL
