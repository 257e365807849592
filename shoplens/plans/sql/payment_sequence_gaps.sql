SELECT order_id,
       CAST(COUNT(*) AS BIGINT) AS payment_rows,
       CAST(COUNT(DISTINCT payment_sequential) AS BIGINT) AS distinct_sequentials,
       CAST(MAX(payment_sequential) AS BIGINT) AS max_sequential
FROM shop_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING NOT (MIN(payment_sequential) = 1 AND MAX(payment_sequential) = COUNT(DISTINCT payment_sequential))
