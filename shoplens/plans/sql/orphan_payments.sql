SELECT p.*
FROM shop_payments p
WHERE p.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
