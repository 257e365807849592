WITH ov AS (
    SELECT order_id, CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(28,2)) AS order_value
    FROM shop_payments WHERE order_id IS NOT NULL GROUP BY order_id
), d AS (
    SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, ov.order_value,
           CAST(floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS BIGINT) AS days_to_deliver
    FROM shop_orders o LEFT JOIN ov ON o.order_id = ov.order_id
    WHERE o.order_status = 'delivered'
), s AS (
    SELECT customer_id,
           CAST(COUNT(order_id) AS BIGINT) AS total_orders,
           CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(28,2)) AS total_revenue,
           CAST(CAST(COALESCE(SUM(order_value), 0) * 100 AS BIGINT) AS DOUBLE) / NULLIF(COUNT(order_value) * 100.0, 0) AS avg_order_value,
           CAST(SUM(days_to_deliver) AS DOUBLE) / NULLIF(COUNT(days_to_deliver), 0) AS avg_days_deliver,
           MIN(order_purchase_timestamp) AS first_order_date,
           MAX(order_purchase_timestamp) AS last_order_date
    FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, CASE WHEN total_orders >= 3 AND total_revenue >= 500 THEN 'VIP'
               WHEN total_orders >= 2 OR total_revenue >= 200 THEN 'LOYAL'
               ELSE 'NEW' END AS customer_segment
FROM s
