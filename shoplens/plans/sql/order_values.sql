SELECT order_id,
       CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(28,2)) AS order_value
FROM shop_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
