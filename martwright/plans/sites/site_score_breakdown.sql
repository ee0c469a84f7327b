WITH demand AS ({{demand_lines}}),
countries AS (SELECT iso_code, name FROM shop_countries),
places AS ({{demand_per_city}})
SELECT scaled.city_id, scaled.country_name, floor(o) AS scaled_orders, r AS scaled_revenue,
       floor(c) AS scaled_customers, d AS scaled_closeness, candidate_rank
FROM ({{scaled_measures}}) AS scaled
JOIN ({{standard_candidate_ranks}}) AS ranked
    ON scaled.city_id = ranked.city_id
    AND scaled.country_name IS NOT DISTINCT FROM ranked.country_name
