SELECT customer_state, customer_segment, CAST(COUNT(*) AS BIGINT) AS persons
FROM {{customer_dimension}}
GROUP BY 1, 2
