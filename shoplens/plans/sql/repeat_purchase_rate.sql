WITH po AS (
    SELECT l.customer_unique_id, COUNT(DISTINCT d.order_id) AS n
    FROM {{delivered_orders}} d JOIN {{account_locations}} l ON d.customer_id = l.customer_id
    WHERE d.order_id IS NOT NULL
    GROUP BY 1
)
SELECT CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(COUNT(*), 0) AS repeat_rate
FROM po
