WITH events AS (
    SELECT id AS order_id, NULL AS change_id, NULL AS changed_at, [status] AS state FROM shop_orders
    UNION
    SELECT order_id, change_id, changed_at, if(op = 'delete', NULL, [status])
    FROM shop_order_changes
), turns AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
)
SELECT order_id, CAST(count(state) OVER in_order AS INTEGER) AS version, state[1] AS status,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
