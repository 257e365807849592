WITH pm AS (
    SELECT DISTINCT l.customer_unique_id, CAST(date_trunc('month', d.order_purchase_timestamp) AS DATE) AS month
    FROM {{delivered_orders}} d JOIN {{account_locations}} l ON d.customer_id = l.customer_id
), c AS (
    SELECT customer_unique_id, MIN(month) AS cohort_month FROM pm GROUP BY 1
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1
)
SELECT c.cohort_month,
       CAST((year(pm.month) * 12 + month(pm.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS BIGINT) AS month_offset,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(COUNT(*) AS BIGINT) AS active_persons
FROM pm JOIN c ON pm.customer_unique_id = c.customer_unique_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
