SELECT 'shop_customers' AS table_name, 'exact_repeat' AS rule, CAST((SELECT COUNT(*) FROM shop_customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_customers' AS table_name, 'repeated_account' AS rule, CAST((SELECT COUNT(*) FROM shop_customers) - (SELECT COUNT(DISTINCT customer_id) FROM shop_customers) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_customers' AS table_name, 'bad_zip' AS rule, CAST((SELECT COUNT(*) FROM shop_customers WHERE NOT COALESCE(regexp_full_match(customer_zip_code_prefix, '[0-9]{5}'), false)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_orders' AS table_name, 'null_order_id' AS rule, CAST((SELECT COUNT(*) FROM shop_orders WHERE order_id IS NULL) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_orders' AS table_name, 'exact_repeat' AS rule, CAST((SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_orders' AS table_name, 'unknown_customer' AS rule, CAST((SELECT COUNT(*) FROM shop_orders o WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_orders' AS table_name, 'odd_status' AS rule, CAST((SELECT COUNT(*) FROM shop_orders WHERE order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'cancelled', 'unavailable', 'invoiced', 'processing', 'approved', 'created')) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_orders' AS table_name, 'delivered_before_purchase' AS rule, CAST((SELECT COUNT(*) FROM shop_orders WHERE order_delivered_customer_date < order_purchase_timestamp) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_orders' AS table_name, 'unparsed_estimate' AS rule, CAST((SELECT COUNT(*) FROM shop_orders WHERE order_estimated_delivery_date IS NOT NULL AND NOT COALESCE((regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?') AND try_strptime(substr(order_estimated_delivery_date, 1, 10), '%Y-%m-%d') IS NOT NULL AND (length(order_estimated_delivery_date) = 10 OR (TRY_CAST(substr(order_estimated_delivery_date, 12, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(order_estimated_delivery_date, 15, 2) AS INTEGER) <= 59 AND TRY_CAST(substr(order_estimated_delivery_date, 18, 2) AS INTEGER) <= 59))), false)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_payments' AS table_name, 'null_order_id' AS rule, CAST((SELECT COUNT(*) FROM shop_payments WHERE order_id IS NULL) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_payments' AS table_name, 'exact_repeat' AS rule, CAST((SELECT COUNT(*) FROM shop_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_payments)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_payments' AS table_name, 'unknown_order' AS rule, CAST((SELECT COUNT(*) FROM shop_payments p WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_payments' AS table_name, 'bad_value' AS rule, CAST((SELECT COUNT(*) FROM shop_payments WHERE payment_value IS NULL OR payment_value < 0) AS BIGINT) AS bad_rows
