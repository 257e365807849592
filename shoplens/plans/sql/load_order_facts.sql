WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_ord DESC) AS nth
    FROM (SELECT *, row_number() OVER () AS src_ord FROM shop_orders) WHERE order_id IS NOT NULL
), paid AS (
    SELECT order_id, COUNT(*) AS payments FROM shop_payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id,
       substr(sha256(COALESCE(a.customer_unique_id, o.customer_id)), 1, 16) AS customer_key,
       o.order_status,
       o.order_purchase_timestamp AS purchased_at,
       o.order_approved_at AS approved_at,
       CASE WHEN regexp_full_match(o.order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(o.order_delivered_carrier_date AS TIMESTAMP) END AS carrier_at,
       o.order_delivered_customer_date AS delivered_at,
       CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?')
            THEN CAST(TRY_CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS DATE) END AS promised_day,
       v.order_value,
       CAST(COALESCE(p.payments, 0) AS BIGINT) AS payments,
       CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month
FROM latest o
LEFT JOIN {{account_locations}} a ON a.customer_id = o.customer_id
LEFT JOIN {{order_values}} v ON v.order_id = o.order_id
LEFT JOIN paid p ON p.order_id = o.order_id
WHERE o.nth = 1
