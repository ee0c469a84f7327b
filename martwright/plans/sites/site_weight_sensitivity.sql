WITH scenarios AS (
    SELECT wo, wr, wc, 20 - wo - wr - wc AS wd
    FROM range(1, 20) AS a(wo), range(1, 20) AS b(wr), range(1, 20) AS c(wc)
    WHERE wd > 0
), ranks AS (
    SELECT city_id, country_name,
           round(CAST((wo * o + wr * r + wc * c + wd * d) / 20 AS DECIMAL(18, 14)), 9) AS score,
           CAST(rank() OVER (PARTITION BY wo, wr, wc ORDER BY score DESC) AS INTEGER) AS place
    FROM ({{corrected_city_measures}}), scenarios
    WHERE score IS NOT NULL
)
SELECT city_id, country_name, min(place) AS best_rank, max(place) AS worst_rank,
       avg(place) AS mean_rank, CAST(count(*) FILTER (place <= 10) AS INTEGER) AS top_ten_scenarios
FROM ranks
GROUP BY ALL
