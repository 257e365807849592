-- Blank: non-null text made only of Unicode white space and U+001C..U+001F.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars)
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(customer_id, ws.chars) = '') AS BIGINT) AS blanks FROM shop_customers, ws
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_unique_id) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(customer_unique_id, ws.chars) = '') AS BIGINT) AS blanks FROM shop_customers, ws
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_zip_code_prefix) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(customer_zip_code_prefix, ws.chars) = '') AS BIGINT) AS blanks FROM shop_customers, ws
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_city) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(customer_city, ws.chars) = '') AS BIGINT) AS blanks FROM shop_customers, ws
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_state) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(customer_state, ws.chars) = '') AS BIGINT) AS blanks FROM shop_customers, ws
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(order_id, ws.chars) = '') AS BIGINT) AS blanks FROM shop_orders, ws
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(customer_id, ws.chars) = '') AS BIGINT) AS blanks FROM shop_orders, ws
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_status) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(order_status, ws.chars) = '') AS BIGINT) AS blanks FROM shop_orders, ws
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_purchase_timestamp) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM shop_orders, ws
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_approved_at) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM shop_orders, ws
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_delivered_carrier_date) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(order_delivered_carrier_date, ws.chars) = '') AS BIGINT) AS blanks FROM shop_orders, ws
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_delivered_customer_date) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM shop_orders, ws
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_estimated_delivery_date) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(order_estimated_delivery_date, ws.chars) = '') AS BIGINT) AS blanks FROM shop_orders, ws
UNION ALL
SELECT 'shop_payments' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(order_id, ws.chars) = '') AS BIGINT) AS blanks FROM shop_payments, ws
UNION ALL
SELECT 'shop_payments' AS table_name, 'payment_sequential' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(payment_sequential) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM shop_payments, ws
UNION ALL
SELECT 'shop_payments' AS table_name, 'payment_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(payment_type) AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE trim(payment_type, ws.chars) = '') AS BIGINT) AS blanks FROM shop_payments, ws
UNION ALL
SELECT 'shop_payments' AS table_name, 'payment_installments' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(payment_installments) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM shop_payments, ws
UNION ALL
SELECT 'shop_payments' AS table_name, 'payment_value' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(payment_value) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM shop_payments, ws
