WITH ov AS (
    SELECT order_id, CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(28,2)) AS order_value
    FROM shop_payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_delivered_customer_date,
       ov.order_value,
       CAST(floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS BIGINT) AS days_to_deliver
FROM shop_orders o LEFT JOIN ov ON o.order_id = ov.order_id
WHERE o.order_status = 'delivered'
