WITH ordered AS (
    SELECT *, row_number() OVER () AS src_ord FROM shop_customers
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY src_ord) AS rn FROM ordered
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM ranked WHERE rn = 1
