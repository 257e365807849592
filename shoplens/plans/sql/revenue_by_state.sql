SELECT l.customer_state,
       CAST(COUNT(*) AS BIGINT) AS delivered_rows,
       CAST(COUNT(d.order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(d.order_value), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COUNT(DISTINCT d.customer_id) AS BIGINT) AS accounts
FROM {{delivered_orders}} d LEFT JOIN {{account_locations}} l ON d.customer_id = l.customer_id
GROUP BY l.customer_state
