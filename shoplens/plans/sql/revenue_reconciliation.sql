WITH oids AS (
    SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL
), kept AS (
    SELECT DISTINCT customer_id FROM {{dedup_customers}}
), d AS (
    SELECT d.*, k.customer_id IS NOT NULL AS is_kept
    FROM {{delivered_orders}} d LEFT JOIN kept k ON d.customer_id = k.customer_id
)
SELECT (SELECT CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(28,2)) FROM shop_payments) AS paid_total,
       (SELECT CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(28,2)) FROM shop_payments
         WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM oids)) AS unmatched_paid,
       (SELECT CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(28,2)) FROM d) AS delivered_value,
       (SELECT CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(28,2)) FROM d WHERE is_kept) AS dimension_value,
       (SELECT CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(28,2)) FROM d WHERE customer_id IS NOT NULL AND NOT is_kept) AS lost_value,
       (SELECT CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(28,2)) FROM d WHERE customer_id IS NULL) AS null_account_value,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM d WHERE order_value IS NULL) AS unpaid_delivered_rows
