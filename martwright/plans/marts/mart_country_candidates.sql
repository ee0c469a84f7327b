WITH demand AS ({{demand_lines}}),
sales AS (
    SELECT country_iso, name AS country_name, country.lat, country.lon,
           count(DISTINCT order_id) AS delivered_orders, sum(total_amount) AS revenue,
           count(DISTINCT user_id) AS customers, sum(quantity) AS units_sold
    FROM demand
    JOIN shop_countries AS country ON country_iso = iso_code
    GROUP BY ALL
), reach AS (
    SELECT site.country_iso, avg({{great_circle_km}}) AS km
    FROM sales AS site, demand AS point
    GROUP BY ALL
), places AS (
    SELECT * REPLACE (CAST(CAST(lat AS DECIMAL(28, 10)) AS DECIMAL(7, 4)) AS lat,
                      CAST(CAST(lon AS DECIMAL(28, 10)) AS DECIMAL(7, 4)) AS lon)
    FROM sales
    JOIN reach USING (country_iso)
)
SELECT * FROM ({{standard_candidate_ranks}})
