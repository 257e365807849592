SELECT l.customer_state,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(d.days_to_deliver) AS DOUBLE) / COUNT(*) AS mean_days,
       CAST(MIN(d.days_to_deliver) AS BIGINT) AS min_days,
       CAST(MAX(d.days_to_deliver) AS BIGINT) AS max_days,
       CAST(COUNT(*) FILTER (WHERE d.days_to_deliver < 0) AS BIGINT) AS negative_rows
FROM {{delivered_orders}} d LEFT JOIN {{account_locations}} l ON d.customer_id = l.customer_id
WHERE d.days_to_deliver IS NOT NULL
GROUP BY 1
