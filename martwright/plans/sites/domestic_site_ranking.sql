WITH means AS (
    SELECT site.id AS city_id, country_iso, count(*) AS domestic_orders,
           CAST(CAST(avg({{great_circle_km}}) AS DECIMAL(28, 10)) AS DECIMAL(9, 2))
               AS avg_distance_km
    FROM ({{located_cities}}) AS site
    JOIN ({{demand_orders}}) AS point USING (country_iso)
    GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY country_iso ORDER BY avg_distance_km) AS INTEGER)
              AS country_rank
FROM means
