SELECT 'customers' AS source, CAST(COUNT(*) AS BIGINT) AS rows, CAST(5 AS BIGINT) AS columns,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_keys, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS null_keys
FROM shop_customers
UNION ALL
SELECT 'orders', CAST(COUNT(*) AS BIGINT), CAST(8 AS BIGINT), CAST(COUNT(DISTINCT order_id) AS BIGINT), CAST(COUNT(*) - COUNT(order_id) AS BIGINT)
FROM shop_orders
UNION ALL
SELECT 'payments', CAST(COUNT(*) AS BIGINT), CAST(5 AS BIGINT), CAST(COUNT(DISTINCT order_id) AS BIGINT), CAST(COUNT(*) - COUNT(order_id) AS BIGINT)
FROM shop_payments
