SELECT DISTINCT *, CAST(changed_at AS DATE) AS change_date FROM shop_order_changes
