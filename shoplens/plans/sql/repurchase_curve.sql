WITH persons AS (
    SELECT DISTINCT a.customer_unique_id AS person, o.order_id, MIN(o.order_purchase_timestamp) OVER (PARTITION BY a.customer_unique_id, o.order_id) AS bought
    FROM shop_orders o JOIN {{account_locations}} a ON a.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' AND o.order_id IS NOT NULL
), ranked AS (
    SELECT person, bought, row_number() OVER (PARTITION BY person ORDER BY bought) AS nth FROM persons
), waits AS (
    SELECT person, MAX(nth) > 1 AS came_back,
           CAST(floor(epoch(COALESCE(MIN(bought) FILTER (WHERE nth = 2), (SELECT MAX(order_purchase_timestamp) FROM shop_orders)) - MIN(bought)) / 86400) AS BIGINT) AS day
    FROM ranked GROUP BY person
), days AS (
    SELECT day, COUNT(*) FILTER (WHERE came_back) AS returned, COUNT(*) AS n FROM waits GROUP BY day
), risk AS (
    SELECT day, returned, CAST(SUM(n) OVER (ORDER BY day DESC) AS BIGINT) AS waiting FROM days
)
SELECT day, waiting, CAST(returned AS BIGINT) AS returned,
       1 - product(1 - returned / waiting) OVER (ORDER BY day) AS returned_share
FROM risk WHERE returned > 0
