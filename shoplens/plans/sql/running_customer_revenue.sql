SELECT customer_id, order_id, order_purchase_timestamp, order_value,
       CAST(COALESCE(SUM(order_value) OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp, order_id), 0) AS DECIMAL(28,2)) AS running_revenue
FROM {{delivered_orders}}
WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
