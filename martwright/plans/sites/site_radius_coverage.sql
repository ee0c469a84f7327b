WITH nearby AS (
    SELECT site.id AS site_id, user_id, total_amount, {{great_circle_km}} AS km
    FROM ({{demand_orders}}) AS point, ({{located_cities}}) AS site
    WHERE km <= 300
), circles AS (
    SELECT id AS city_id, unnest([50, 150, 300]) AS radius_km FROM ({{located_cities}})
)
SELECT city_id, radius_km, count(km) AS orders, count(DISTINCT user_id) AS customers,
       CAST(ifnull(sum(total_amount), 0) AS DECIMAL(18, 2)) AS revenue
FROM circles
LEFT JOIN nearby ON site_id = city_id AND km <= radius_km
GROUP BY ALL
