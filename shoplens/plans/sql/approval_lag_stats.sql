SELECT order_status,
       CAST(COUNT(order_approved_at) AS BIGINT) AS approved_rows,
       CAST(COUNT(*) - COUNT(order_approved_at) AS BIGINT) AS unapproved_rows,
       CAST(SUM(date_diff('microsecond', order_purchase_timestamp, order_approved_at)) AS DOUBLE) / NULLIF(COUNT(order_approved_at), 0) / 3600000000.0 AS mean_hours,
       CAST(MIN(date_diff('microsecond', order_purchase_timestamp, order_approved_at)) AS DOUBLE) / 3600000000.0 AS min_hours,
       CAST(MAX(date_diff('microsecond', order_purchase_timestamp, order_approved_at)) AS DOUBLE) / 3600000000.0 AS max_hours
FROM shop_orders
GROUP BY 1
