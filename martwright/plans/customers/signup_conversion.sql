WITH accounts AS (
    SELECT shop_users.id, registered_at, count(user_id) AS placed,
           count(*) FILTER (status = 'delivered') AS received,
           count(*) FILTER (created_at >= registered_at
                            AND created_at < registered_at + INTERVAL 720 HOUR) AS early
    FROM shop_users
    LEFT JOIN shop_orders ON user_id = shop_users.id
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', registered_at) AS DATE) AS signup_month, count(*) AS users,
       count(*) FILTER (placed > 0) AS ordered,
       count(*) FILTER (early > 0) AS ordered_within_30_days,
       count(*) FILTER (received >= 1) AS delivered, count(*) FILTER (received >= 2) AS repeated
FROM accounts
GROUP BY ALL
