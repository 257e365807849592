SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS order_rows,
       CAST(COUNT(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS delivered_rows
FROM shop_orders
GROUP BY 1, 2
