SELECT order_id, order_status,
       CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date END AS delivered_at
FROM shop_orders
