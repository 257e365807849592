WITH po AS (
    SELECT l.customer_unique_id, d.order_id, MIN(d.order_purchase_timestamp) AS ts
    FROM {{delivered_orders}} d JOIN {{account_locations}} l ON d.customer_id = l.customer_id
    WHERE d.order_id IS NOT NULL
    GROUP BY 1, 2
), g AS (
    SELECT customer_unique_id, ts,
           date_diff('microsecond', lag(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts), ts) AS gap
    FROM po
)
SELECT left(sha256(customer_unique_id), 16) AS customer_key,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(date_diff('microsecond', MIN(ts), MAX(ts)) AS DOUBLE) / 86400000000.0 / CAST(COUNT(*) - 1 AS DOUBLE) AS mean_gap_days,
       CAST(MAX(gap) AS DOUBLE) / 86400000000.0 AS max_gap_days
FROM g
GROUP BY customer_unique_id
HAVING COUNT(*) >= 2
