SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(COUNT(*) AS BIGINT) AS delivered_rows,
       CAST(COUNT(order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(28,2)) AS revenue
FROM {{delivered_orders}} d
GROUP BY 1
