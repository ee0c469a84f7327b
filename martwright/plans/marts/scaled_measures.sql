-- Scales the orders (o), revenue (r), customers (c) and distance (d) of the enclosing places.
WITH rounded AS (
    SELECT * REPLACE (round(CAST(km AS DECIMAL(28, 10)), 2) AS km) FROM places
), spans AS (
    SELECT min(COLUMNS('^(delivered_orders|revenue|customers|km)$')) AS "low_\1",
           max(COLUMNS('^(delivered_orders|revenue|customers|km)$')) AS "high_\1"
    FROM rounded
)
SELECT rounded.*,
       (delivered_orders - low_delivered_orders)
           / nullif(high_delivered_orders - low_delivered_orders, 0) AS o,
       (revenue - low_revenue) / nullif(high_revenue - low_revenue, 0) AS r,
       (customers - low_customers) / nullif(high_customers - low_customers, 0) AS c,
       (high_km - km) / nullif(high_km - low_km, 0) AS d
FROM rounded, spans
