-- Scores within each grp of grouped_orders, which the enclosing statement defines.
WITH totals AS (
    SELECT grp, user_id, max(created_at) AS last_order_at, CAST(count(*) AS INTEGER) AS frequency,
           CAST(sum(total_amount) AS DECIMAL(14, 2)) AS monetary,
           CAST(max(max(created_at)) OVER (PARTITION BY grp) AS DATE) + 1 AS analysis_date
    FROM grouped_orders
    WHERE status = 'delivered'
    GROUP BY grp, user_id
), dated AS (
    SELECT *, CAST(analysis_date - CAST(last_order_at AS DATE) AS INTEGER) AS recency_days
    FROM totals
), counted AS (
    SELECT *, greatest(count(*) OVER (PARTITION BY grp) - 1, 1) AS others,
           rank() OVER (PARTITION BY grp ORDER BY recency_days NULLS LAST) - 1 AS more_recent,
           rank() OVER (PARTITION BY grp ORDER BY frequency) - 1 AS less_frequent,
           rank() OVER (PARTITION BY grp ORDER BY monetary NULLS LAST) - 1 AS spent_less
    FROM dated
), fifths AS (
    SELECT *, CAST(least(5, 1 + 5 * (others - more_recent) // others) AS SMALLINT) AS r_score,
           CAST(least(5, 1 + 5 * less_frequent // others) AS SMALLINT) AS f_score,
           CAST(least(5, 1 + 5 * spent_less // others) AS SMALLINT) AS m_score,
           CAST(100 * r_score + 10 * f_score + m_score AS VARCHAR) AS rfm_code
    FROM counted
)
SELECT *, CASE WHEN rfm_code ~ '[45][45][45]' THEN 'Champions'
               WHEN rfm_code ~ '[345][45].' THEN 'Loyal Customers'
               WHEN rfm_code ~ '51.' THEN 'New Customers'
               WHEN rfm_code ~ '[45][23].' THEN 'Potential Loyalists'
               WHEN rfm_code ~ '[12][345].' THEN 'At Risk'
               WHEN rfm_code ~ '1[12].' THEN 'Lost Customers'
               WHEN rfm_code ~ '[345][12][45]' THEN 'Big Spenders'
               ELSE 'Regular Customers' END AS segment
FROM fifths
