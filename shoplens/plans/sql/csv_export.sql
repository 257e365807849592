WITH c AS (SELECT * FROM shop_customers),
f AS (
    SELECT
        CASE WHEN customer_id IS NULL THEN '' WHEN regexp_matches(customer_id, '[,"\r\n]') THEN '"' || replace(customer_id, '"', '""') || '"' ELSE customer_id END AS f1,
        CASE WHEN customer_unique_id IS NULL THEN '' WHEN regexp_matches(customer_unique_id, '[,"\r\n]') THEN '"' || replace(customer_unique_id, '"', '""') || '"' ELSE customer_unique_id END AS f2,
        CASE WHEN customer_zip_code_prefix IS NULL THEN '' WHEN regexp_matches(customer_zip_code_prefix, '[,"\r\n]') THEN '"' || replace(customer_zip_code_prefix, '"', '""') || '"' ELSE customer_zip_code_prefix END AS f3,
        CASE WHEN customer_city IS NULL THEN '' WHEN regexp_matches(customer_city, '[,"\r\n]') THEN '"' || replace(customer_city, '"', '""') || '"' ELSE customer_city END AS f4,
        CASE WHEN customer_state IS NULL THEN '' WHEN regexp_matches(customer_state, '[,"\r\n]') THEN '"' || replace(customer_state, '"', '""') || '"' ELSE customer_state END AS f5
    FROM c
)
SELECT 'customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state' AS line
UNION ALL
SELECT f1 || ',' || f2 || ',' || f3 || ',' || f4 || ',' || f5 FROM f
