WITH e AS (
    SELECT customer_id,
           CAST(date_diff('day', CAST(strptime(substr(order_estimated_delivery_date, 1, 10), '%Y-%m-%d') AS DATE), CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS gap_days
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND (regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?') AND try_strptime(substr(order_estimated_delivery_date, 1, 10), '%Y-%m-%d') IS NOT NULL AND (length(order_estimated_delivery_date) = 10 OR (TRY_CAST(substr(order_estimated_delivery_date, 12, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(order_estimated_delivery_date, 15, 2) AS INTEGER) <= 59 AND TRY_CAST(substr(order_estimated_delivery_date, 18, 2) AS INTEGER) <= 59)))
)
SELECT l.customer_state, e.gap_days, CAST(COUNT(*) AS BIGINT) AS delivered_rows
FROM e LEFT JOIN {{account_locations}} l ON e.customer_id = l.customer_id
GROUP BY 1, 2
