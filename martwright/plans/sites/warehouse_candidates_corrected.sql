WITH scaled AS ({{corrected_city_measures}})
SELECT * EXCLUDE (exact_score),
       rank() OVER (ORDER BY exact_score DESC NULLS LAST) AS candidate_rank
FROM ({{candidate_scores}})
