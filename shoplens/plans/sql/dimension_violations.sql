WITH d AS (
    SELECT * FROM {{customer_dimension}}
), dup AS (
    SELECT customer_key FROM d WHERE customer_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
)
SELECT customer_key, 'null_key' AS rule, CAST(NULL AS BIGINT) AS value_length FROM d WHERE customer_key IS NULL
UNION ALL
SELECT customer_key, 'duplicate_key', CAST(NULL AS BIGINT) FROM d WHERE customer_key IN (SELECT customer_key FROM dup)
UNION ALL
SELECT customer_key, 'key_too_long', CAST(length(customer_key) AS BIGINT) FROM d WHERE length(customer_key) > 16
UNION ALL
SELECT customer_key, 'city_too_long', CAST(length(customer_city) AS BIGINT) FROM d WHERE length(customer_city) > 100
UNION ALL
SELECT customer_key, 'state_too_long', CAST(length(customer_state) AS BIGINT) FROM d WHERE length(customer_state) > 2
UNION ALL
SELECT customer_key, 'zip_too_long', CAST(length(zip_code) AS BIGINT) FROM d WHERE length(zip_code) > 10
UNION ALL
SELECT customer_key, 'segment_too_long', CAST(length(customer_segment) AS BIGINT) FROM d WHERE length(customer_segment) > 20
UNION ALL
SELECT customer_key, 'version_too_long', CAST(length(etl_pipeline_ver) AS BIGINT) FROM d WHERE length(etl_pipeline_ver) > 20
