WITH demand AS ({{demand_lines}}),
countries AS (SELECT iso_code, name FROM shop_countries),
places AS ({{demand_per_city}})
SELECT * FROM ({{standard_candidate_ranks}})
