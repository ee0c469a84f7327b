WITH demand AS (
    SELECT * REPLACE (sum(quantity) AS quantity) FROM ({{demand_lines}}) GROUP BY ALL
), countries AS (SELECT DISTINCT iso_code, name FROM shop_countries),
places AS ({{demand_per_city}})
SELECT * FROM ({{scaled_measures}})
