SELECT order_id, order_approved_at,
       order_approved_at + INTERVAL 2 DAY AS expected_carrier_at,
       order_approved_at + INTERVAL 15 DAY AS expected_delivery_at,
       strftime(order_approved_at + INTERVAL 2 DAY, '%Y-%m-%dT%H:%M:%S') AS expected_carrier_text,
       strftime(order_approved_at + INTERVAL 15 DAY, '%Y-%m-%dT%H:%M:%S') AS expected_delivery_text
FROM shop_orders
