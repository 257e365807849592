WITH po AS (
    SELECT l.customer_unique_id, d.order_id, MAX(d.order_purchase_timestamp) AS last_ts, MAX(d.order_value) AS v
    FROM {{delivered_orders}} d JOIN {{account_locations}} l ON d.customer_id = l.customer_id
    WHERE d.order_id IS NOT NULL
    GROUP BY 1, 2
), pp AS (
    SELECT customer_unique_id, MAX(last_ts) AS last_ts, COUNT(*) AS frequency,
           CAST(COALESCE(SUM(v), 0) AS DECIMAL(28,2)) AS monetary
    FROM po GROUP BY 1
), r AS (
    SELECT MAX(order_purchase_timestamp) AS as_of FROM shop_orders
), b AS (
    SELECT left(sha256(customer_unique_id), 16) AS customer_key,
           CAST(floor(date_diff('microsecond', last_ts, r.as_of) / 86400000000.0) AS BIGINT) AS recency_days,
           CAST(frequency AS BIGINT) AS frequency,
           monetary
    FROM pp, r
)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / COUNT(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / COUNT(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / COUNT(*) OVER ()) AS INTEGER) AS m_score
FROM b
