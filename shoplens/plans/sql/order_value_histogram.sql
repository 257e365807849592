SELECT CAST(floor(order_value / 50) * 50 AS DECIMAL(28,2)) AS bucket_start,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(order_value) AS DECIMAL(28,2)) AS value_sum
FROM {{order_values}}
GROUP BY 1
