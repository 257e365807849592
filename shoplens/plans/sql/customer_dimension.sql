-- The customer dimension with the load time fixed at 2024-01-01 00:00:00.
WITH ov AS (
    SELECT order_id, CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(28,2)) AS order_value
    FROM shop_payments WHERE order_id IS NOT NULL GROUP BY order_id
), d AS (
    SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, ov.order_value,
           CAST(floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS BIGINT) AS days_to_deliver
    FROM shop_orders o LEFT JOIN ov ON o.order_id = ov.order_id
    WHERE o.order_status = 'delivered'
), parts AS (
    SELECT customer_id,
           CAST(COUNT(order_id) AS BIGINT) AS total_orders,
           CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(28,2)) AS revenue,
           CAST(COALESCE(SUM(order_value), 0) * 100 AS BIGINT) AS cents,
           NULLIF(COUNT(order_value), 0) AS valued,
           CAST(COALESCE(SUM(days_to_deliver), 0) AS BIGINT) AS days_sum,
           NULLIF(COUNT(days_to_deliver), 0) AS days_count,
           MIN(order_purchase_timestamp) AS first_order_date,
           MAX(order_purchase_timestamp) AS last_order_date
    FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id
), rounded AS (
    SELECT *,
           ((cents % valued) + valued) % valued AS r1,
           (cents - (((cents % valued) + valued) % valued)) // valued AS q1,
           ((days_sum * 10 % days_count) + days_count) % days_count AS r2,
           (days_sum * 10 - (((days_sum * 10 % days_count) + days_count) % days_count)) // days_count AS q2
    FROM parts
), stats AS (
    SELECT customer_id, total_orders, revenue, first_order_date, last_order_date,
           CASE WHEN valued IS NULL THEN NULL ELSE
               CAST(q1 + CASE WHEN 2 * r1 > valued OR (2 * r1 = valued AND q1 % 2 <> 0) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_order_value,
           CASE WHEN days_count IS NULL THEN NULL ELSE
               CAST(q2 + CASE WHEN 2 * r2 > days_count OR (2 * r2 = days_count AND q2 % 2 <> 0) THEN 1 ELSE 0 END AS DOUBLE) / 10 END AS avg_days_deliver,
           CASE WHEN total_orders >= 3 AND revenue >= 500 THEN 'VIP'
                WHEN total_orders >= 2 OR revenue >= 200 THEN 'LOYAL'
                ELSE 'NEW' END AS customer_segment
    FROM rounded
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY src_ord) AS rn
        FROM (SELECT *, row_number() OVER () AS src_ord FROM shop_customers)
    ) WHERE rn = 1
)
SELECT left(sha256(c.customer_unique_id), 16) AS customer_key,
       trim(array_to_string(list_transform(regexp_extract_all(customer_city, '[\p{Lu}\p{Ll}\p{Lt}]*[^\p{Lu}\p{Ll}\p{Lt}]?'), lambda w: concat(upper(w[1]), lower(w[2:]))), ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS customer_city,
       trim(upper(c.customer_state), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS customer_state,
       c.customer_zip_code_prefix AS zip_code,
       CAST(COALESCE(s.total_orders, 0) AS BIGINT) AS total_orders,
       COALESCE(CAST(s.revenue AS DOUBLE), 0.0) AS total_revenue,
       COALESCE(s.avg_order_value, 0.0) AS avg_order_value,
       COALESCE(s.avg_days_deliver, 0.0) AS avg_days_deliver,
       s.first_order_date,
       s.last_order_date,
       COALESCE(s.customer_segment, 'NO_ORDER') AS customer_segment,
       TIMESTAMP '2024-01-01 00:00:00' AS etl_loaded_at,
       '1.0.0' AS etl_pipeline_ver
FROM firsts c LEFT JOIN stats s ON c.customer_id = s.customer_id
