WITH alike AS (
    SELECT id, user_id, total_amount, created_at,
           {'user': user_id, 'amount': total_amount,
            'to': lower(trim(ifnull(address, ''), ' '))} AS grp
    FROM shop_orders
    WHERE user_id IS NOT NULL AND total_amount IS NOT NULL AND created_at IS NOT NULL
), marked AS (
    SELECT *, if(epoch_us(created_at) - epoch_us(lag(created_at) OVER in_time) <= 120e6, 0, 1)
                  AS starts
    FROM alike
    WINDOW in_time AS (PARTITION BY grp ORDER BY created_at, id)
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY grp ORDER BY created_at, id) AS run FROM marked
)
SELECT id AS order_id, user_id, total_amount, first_value(id) OVER in_run AS first_order_id,
       (epoch_us(created_at) - epoch_us(min(created_at) OVER in_run)) / 1e6 AS seconds_after_first
FROM runs
WINDOW in_run AS (PARTITION BY grp, run ORDER BY created_at, id)
QUALIFY starts = 0
