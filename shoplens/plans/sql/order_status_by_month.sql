SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, order_status,
       CAST(COUNT(*) AS BIGINT) AS order_rows,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_orders
FROM shop_orders
GROUP BY 1, 2
