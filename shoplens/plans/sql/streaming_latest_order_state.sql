WITH ordered AS (
    SELECT *, row_number() OVER () AS src_ord FROM shop_orders
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_ord DESC) AS rn
    FROM ordered WHERE order_id IS NOT NULL
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM ranked WHERE rn = 1
