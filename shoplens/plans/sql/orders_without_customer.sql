SELECT o.*
FROM shop_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
