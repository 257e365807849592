SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS delivered_rows,
       CAST(COUNT(order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(order_value) AS DOUBLE) / NULLIF(COUNT(order_value), 0) AS avg_order_value
FROM {{delivered_orders}}
GROUP BY 1
