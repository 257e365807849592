-- Every version of each person's dimension row: cumulative metrics of the kept account
-- at each purchase time (untimed rows first), an opening NO_ORDER version before the
-- first timed purchase, and one NO_ORDER row for persons without delivered rows.
WITH ov AS (
    SELECT order_id, CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(28,2)) AS order_value
    FROM shop_payments WHERE order_id IS NOT NULL GROUP BY order_id
), d AS (
    SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, ov.order_value,
           CAST(floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS BIGINT) AS days_to_deliver
    FROM shop_orders o LEFT JOIN ov ON o.order_id = ov.order_id
    WHERE o.order_status = 'delivered' AND o.customer_id IS NOT NULL
), tp AS (
    SELECT customer_id, order_purchase_timestamp AS valid_from,
           COUNT(order_id) AS n, COALESCE(SUM(order_value), 0) AS rev, COUNT(order_value) AS valued,
           COALESCE(SUM(days_to_deliver), 0) AS dsum, COUNT(days_to_deliver) AS dcount
    FROM d GROUP BY customer_id, order_purchase_timestamp
), cum AS (
    SELECT customer_id, valid_from,
           lead(valid_from) OVER w AS valid_to,
           CAST(SUM(n) OVER w AS BIGINT) AS total_orders,
           CAST(SUM(rev) OVER w AS DECIMAL(28,2)) AS revenue,
           CAST(SUM(valued) OVER w AS BIGINT) AS valued_orders,
           CAST(SUM(dsum) OVER w AS BIGINT) AS days_sum,
           CAST(SUM(dcount) OVER w AS BIGINT) AS days_count,
           CASE WHEN valid_from IS NOT NULL THEN MIN(valid_from) OVER (PARTITION BY customer_id) END AS first_order_date,
           valid_from AS last_order_date
    FROM tp
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), opening AS (
    SELECT customer_id, CAST(NULL AS TIMESTAMP) AS valid_from, MIN(valid_from) AS valid_to,
           CAST(NULL AS BIGINT) AS total_orders, CAST(NULL AS DECIMAL(28,2)) AS revenue,
           CAST(NULL AS BIGINT) AS valued_orders, CAST(NULL AS BIGINT) AS days_sum, CAST(NULL AS BIGINT) AS days_count,
           CAST(NULL AS TIMESTAMP) AS first_order_date, CAST(NULL AS TIMESTAMP) AS last_order_date
    FROM tp GROUP BY customer_id HAVING COUNT(*) = COUNT(valid_from)
), versions AS (
    SELECT * FROM cum UNION ALL SELECT * FROM opening
), rounded AS (
    SELECT *,
           CAST(revenue * 100 AS BIGINT) AS cents,
           NULLIF(valued_orders, 0) AS valued,
           NULLIF(days_count, 0) AS dc
    FROM versions
), rounded2 AS (
    SELECT *,
           ((cents % valued) + valued) % valued AS r1,
           (cents - (((cents % valued) + valued) % valued)) // valued AS q1,
           ((days_sum * 10 % dc) + dc) % dc AS r2,
           (days_sum * 10 - (((days_sum * 10 % dc) + dc) % dc)) // dc AS q2
    FROM rounded
), stats AS (
    SELECT customer_id, valid_from, valid_to, total_orders, revenue, first_order_date, last_order_date,
           CASE WHEN valued IS NULL THEN NULL ELSE
               CAST(q1 + CASE WHEN 2 * r1 > valued OR (2 * r1 = valued AND q1 % 2 <> 0) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_order_value,
           CASE WHEN dc IS NULL THEN NULL ELSE
               CAST(q2 + CASE WHEN 2 * r2 > dc OR (2 * r2 = dc AND q2 % 2 <> 0) THEN 1 ELSE 0 END AS DOUBLE) / 10 END AS avg_days_deliver,
           CASE WHEN total_orders IS NULL THEN 'NO_ORDER'
                WHEN total_orders >= 3 AND revenue >= 500 THEN 'VIP'
                WHEN total_orders >= 2 OR revenue >= 200 THEN 'LOYAL'
                ELSE 'NEW' END AS customer_segment
    FROM rounded2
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
       s.valid_from,
       s.valid_to,
       s.valid_to IS NULL AS is_current
FROM firsts c LEFT JOIN stats s ON c.customer_id = s.customer_id
