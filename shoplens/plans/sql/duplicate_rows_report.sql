SELECT 'shop_customers' AS table_name,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
FROM shop_customers
UNION ALL
SELECT 'shop_orders' AS table_name,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
FROM shop_orders
UNION ALL
SELECT 'shop_payments' AS table_name,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_payments)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_payments)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT order_id FROM shop_payments WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
FROM shop_payments
