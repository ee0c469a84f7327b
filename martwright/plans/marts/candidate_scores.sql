-- The enclosing statement defines scaled. Doubles become decimals before they are rounded.
SELECT * EXCLUDE (km, o, r, c, d) REPLACE (
           CAST(revenue AS DECIMAL(18, 2)) AS revenue, CAST(units_sold AS BIGINT) AS units_sold
       ),
       CAST(CAST(revenue / delivered_orders AS DECIMAL(28, 8))
            AS DECIMAL(18, 2)) AS avg_order_value,
       CAST(CAST(100 * delivered_orders / sum(delivered_orders) OVER () AS DECIMAL(28, 10))
            AS DECIMAL(9, 2)) AS order_share,
       CAST(CAST(100 * revenue / sum(revenue) OVER () AS DECIMAL(28, 10))
            AS DECIMAL(9, 2)) AS revenue_share,
       CAST(km AS DECIMAL(9, 2)) AS avg_distance_km,
       CAST(CAST(0.55 * o + 0.30 * r + 0.15 * c AS DECIMAL(18, 13))
            AS DECIMAL(5, 4)) AS demand_score,
       CAST(CAST(d AS DECIMAL(18, 13)) AS DECIMAL(5, 4)) AS distance_score,
       CAST(0.45 * o + 0.30 * r + 0.15 * c + 0.10 * d AS DECIMAL(18, 13)) AS exact_score,
       CAST(exact_score AS DECIMAL(5, 4)) AS final_score
FROM scaled
