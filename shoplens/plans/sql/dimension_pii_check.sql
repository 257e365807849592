WITH d AS (
    SELECT * FROM {{customer_dimension}}
), ids AS (
    SELECT customer_id AS v FROM shop_customers UNION SELECT customer_unique_id FROM shop_customers
), cells AS (
    SELECT unnest([customer_key, customer_city, customer_state, zip_code, customer_segment, etl_pipeline_ver]) AS v FROM d
)
SELECT CAST((SELECT COUNT(*) FROM d) AS BIGINT) AS rows,
       CAST((SELECT COUNT(*) FROM cells WHERE v IN (SELECT v FROM ids)) AS BIGINT) AS raw_id_cells,
       CAST((SELECT COUNT(DISTINCT customer_key) FROM d) AS BIGINT) AS distinct_keys
