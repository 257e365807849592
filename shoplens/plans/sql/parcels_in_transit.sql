WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_ord DESC) AS nth
    FROM (SELECT *, row_number() OVER () AS src_ord FROM shop_orders) WHERE order_id IS NOT NULL
), sent AS (
    SELECT customer_id, order_status, order_delivered_customer_date AS arrival,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS handed
    FROM latest WHERE nth = 1 AND order_status IN ('shipped', 'delivered')
), placed AS (
    SELECT a.customer_state, CAST(s.handed AS DATE) AS handed, CAST(s.arrival AS DATE) AS arrived
    FROM sent s LEFT JOIN {{account_locations}} a ON a.customer_id = s.customer_id
    WHERE s.handed IS NOT NULL AND (s.arrival >= s.handed OR (s.arrival IS NULL AND s.order_status = 'shipped'))
), days AS (
    SELECT CAST(unnest(generate_series(date_trunc('day', MIN(order_purchase_timestamp)), MAX(order_purchase_timestamp), INTERVAL 1 DAY)) AS DATE) AS day FROM shop_orders
)
SELECT d.day, p.customer_state,
       CAST(COUNT(*) FILTER (WHERE p.handed = d.day) AS BIGINT) AS handed_over,
       CAST(COUNT(*) FILTER (WHERE p.arrived = d.day) AS BIGINT) AS arrived,
       CAST(COUNT(*) FILTER (WHERE p.handed <= d.day AND (p.arrived > d.day OR p.arrived IS NULL)) AS BIGINT) AS in_transit
FROM days d CROSS JOIN placed p
GROUP BY d.day, p.customer_state
