WITH delivered AS (SELECT * FROM shop_orders WHERE status = 'delivered'),
rfm AS ({{mart_rfm_customers}}),
checks(check_name, expected, actual) AS (
    SELECT 'orders count', (SELECT count(*) FROM shop_orders), count(*) FROM ({{mart_orders}})
    UNION ALL
    SELECT 'sales items count', (SELECT count(*) FROM shop_order_items), count(*)
    FROM ({{mart_sales_items}})
    UNION ALL
    SELECT 'RFM customers count', (SELECT count(DISTINCT user_id) FROM delivered), count(*) FROM rfm
    UNION ALL
    SELECT 'delivered revenue', (SELECT ifnull(sum(total_amount), 0) FROM delivered),
           ifnull(sum(monetary), 0)
    FROM rfm
    UNION ALL
    SELECT 'warehouse_candidates rows', NULL, count(*) FROM ({{mart_warehouse_candidates}})
    UNION ALL
    SELECT 'country_candidates rows', NULL, count(*) FROM ({{mart_country_candidates}})
)
SELECT check_name, CAST(expected AS DECIMAL(18, 2)) AS expected,
       CAST(actual AS DECIMAL(18, 2)) AS actual, ifnull(expected = actual, actual > 0) AS passed
FROM checks
