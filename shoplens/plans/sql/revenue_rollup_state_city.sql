SELECT CASE GROUPING(l.customer_state, l.customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       l.customer_state, l.customer_city,
       CAST(COUNT(d.order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(d.order_value), 0) AS DECIMAL(28,2)) AS revenue
FROM {{delivered_orders}} d LEFT JOIN {{account_locations}} l ON d.customer_id = l.customer_id
GROUP BY ROLLUP (l.customer_state, l.customer_city)
