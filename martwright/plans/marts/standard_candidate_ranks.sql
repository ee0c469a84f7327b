-- The enclosing statement defines places.
WITH scaled AS (SELECT * REPLACE (floor(o) AS o, floor(c) AS c) FROM ({{scaled_measures}}))
SELECT * EXCLUDE (exact_score),
       rank() OVER (ORDER BY exact_score DESC NULLS FIRST) AS candidate_rank
FROM ({{candidate_scores}})
