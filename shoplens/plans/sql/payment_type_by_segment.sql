WITH kept AS (
    SELECT customer_id FROM {{dedup_customers}} k
), d AS (
    SELECT order_id, customer_id FROM shop_orders
    WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM kept)
), s AS (
    SELECT * FROM {{customer_stats}} cs
), j AS (
    SELECT s.customer_segment, p.payment_type, p.payment_value
    FROM d JOIN shop_payments p ON d.order_id = p.order_id
    JOIN s ON d.customer_id = s.customer_id
), g AS (
    SELECT customer_segment, payment_type,
           CAST(COUNT(*) AS BIGINT) AS payment_rows,
           CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(28,2)) AS paid_value
    FROM j GROUP BY 1, 2
)
SELECT *, CAST(paid_value AS DOUBLE) / NULLIF(CAST(SUM(paid_value) OVER (PARTITION BY customer_segment) AS DOUBLE), 0) AS value_share
FROM g
