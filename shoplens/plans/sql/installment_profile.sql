SELECT payment_installments,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(COUNT(*) FILTER (WHERE payment_type = 'credit_card') AS BIGINT) AS credit_card_payments,
       CAST(SUM(payment_value) AS DOUBLE) / NULLIF(COUNT(payment_value), 0) AS avg_value
FROM shop_payments
GROUP BY 1
