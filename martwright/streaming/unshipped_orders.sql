SELECT id AS order_id, user_id, created_at, created_at + INTERVAL 72 HOUR AS deadline
FROM shop_orders AS watched
WHERE status IN ('paid', 'shipped', 'delivered') AND deadline < '2026-01-01' AND NOT EXISTS (
    SELECT 1 FROM wms_shipments AS parcel
    WHERE parcel.order_id = watched.id
      AND shipped_at BETWEEN watched.created_at AND watched.created_at + INTERVAL 72 HOUR
)
