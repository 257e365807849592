WITH t AS (
    SELECT payment_type,
           CAST(COUNT(*) AS BIGINT) AS payments,
           CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(28,2)) AS total_value
    FROM shop_payments
    GROUP BY payment_type
)
SELECT *, CAST(total_value AS DOUBLE) / NULLIF(CAST(SUM(total_value) OVER () AS DOUBLE), 0) AS value_share
FROM t
