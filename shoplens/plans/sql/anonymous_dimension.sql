WITH zips AS (
    SELECT *, count(*) OVER (PARTITION BY customer_state, customer_city, zip_code) >= 10 AS by_zip FROM {{customer_dimension}} d
), cities AS (
    SELECT *, count(*) FILTER (NOT by_zip) OVER (PARTITION BY customer_state, customer_city) >= 10 AS by_city FROM zips
), states AS (
    SELECT *, count(*) FILTER (NOT by_zip AND NOT by_city) OVER (PARTITION BY customer_state) >= 10 AS by_state FROM cities
), everywhere AS (
    SELECT *, count(*) FILTER (NOT by_zip AND NOT by_city AND NOT by_state) OVER () >= 10 AS by_all FROM states
), levels AS (
    SELECT *, CASE WHEN by_zip THEN 'zip' WHEN by_city THEN 'city' WHEN by_state THEN 'state' WHEN by_all THEN 'all' END AS place_level
    FROM everywhere
)
SELECT place_level,
       CASE WHEN place_level <> 'all' THEN customer_state END AS customer_state,
       CASE WHEN place_level IN ('zip', 'city') THEN customer_city END AS customer_city,
       CASE WHEN place_level = 'zip' THEN zip_code END AS zip_code,
       total_orders, total_revenue, avg_order_value, avg_days_deliver, customer_segment
FROM levels WHERE place_level IS NOT NULL
