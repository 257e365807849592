WITH a AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS n
    FROM (SELECT DISTINCT customer_id FROM shop_customers)
)
SELECT customer_id, CAST(n AS BIGINT) AS row_number, md5('cust' || CAST(n AS VARCHAR)) AS surrogate_id
FROM a
