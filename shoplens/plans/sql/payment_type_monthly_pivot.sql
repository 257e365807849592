WITH om AS (
    SELECT order_id, CAST(date_trunc('month', MIN(order_purchase_timestamp)) AS DATE) AS month
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT om.month,
       CAST(COALESCE(SUM(p.payment_value) FILTER (WHERE p.payment_type = 'credit_card'), 0) AS DECIMAL(28,2)) AS credit_card,
       CAST(COALESCE(SUM(p.payment_value) FILTER (WHERE p.payment_type = 'boleto'), 0) AS DECIMAL(28,2)) AS boleto,
       CAST(COALESCE(SUM(p.payment_value) FILTER (WHERE p.payment_type = 'voucher'), 0) AS DECIMAL(28,2)) AS voucher,
       CAST(COALESCE(SUM(p.payment_value) FILTER (WHERE p.payment_type = 'debit_card'), 0) AS DECIMAL(28,2)) AS debit_card,
       CAST(COALESCE(SUM(p.payment_value) FILTER (WHERE p.payment_type IS NULL OR p.payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card')), 0) AS DECIMAL(28,2)) AS other,
       CAST(COALESCE(SUM(p.payment_value), 0) AS DECIMAL(28,2)) AS total
FROM shop_payments p JOIN om ON p.order_id = om.order_id
GROUP BY om.month
