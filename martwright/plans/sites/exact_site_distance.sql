WITH point AS (
    SELECT lat, lon, count(*) AS n
    FROM ({{demand_lines}})
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
)
SELECT id AS city_id, CAST(sum(n) AS BIGINT) AS demand_lines,
       sum(n * {{great_circle_km}}) / demand_lines AS avg_distance_km
FROM ({{located_cities}}) AS site, point
GROUP BY id
