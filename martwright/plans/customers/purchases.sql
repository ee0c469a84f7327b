SELECT * FROM shop_orders
WHERE status = 'delivered' AND user_id IS NOT NULL AND created_at IS NOT NULL
