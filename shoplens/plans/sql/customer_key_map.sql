SELECT DISTINCT customer_unique_id, left(sha256(customer_unique_id), 16) AS customer_key
FROM shop_customers
