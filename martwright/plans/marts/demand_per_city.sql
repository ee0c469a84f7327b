-- The enclosing statement defines demand and countries.
WITH reach AS (
    SELECT site.id AS city_id, avg({{great_circle_km}}) AS km
    FROM shop_cities AS site, demand AS point
    GROUP BY ALL
), sales AS (
    SELECT city_id, name AS country_name, count(DISTINCT order_id) AS delivered_orders,
           sum(total_amount) AS revenue, count(DISTINCT user_id) AS customers,
           sum(quantity) AS units_sold
    FROM demand
    JOIN countries ON country_iso = iso_code
    GROUP BY ALL
)
SELECT country_iso, country_name, city_id, name AS city_name, delivered_orders, revenue, customers,
       units_sold, km
FROM sales
JOIN reach USING (city_id)
JOIN shop_cities ON city_id = id
