SELECT customer_key, CAST(COUNT(DISTINCT customer_unique_id) AS BIGINT) AS identities
FROM {{customer_key_map}}
GROUP BY 1
HAVING COUNT(DISTINCT customer_unique_id) >= 2
