WITH accts AS (
    SELECT DISTINCT customer_unique_id, customer_id FROM shop_customers
), multi AS (
    SELECT customer_unique_id, COUNT(*) AS accounts FROM accts GROUP BY 1 HAVING COUNT(*) > 1
), kept AS (
    SELECT customer_unique_id, customer_id AS kept_id FROM {{dedup_customers}}
), lost AS (
    SELECT a.customer_unique_id, COUNT(*) AS lost_rows, SUM(d.order_value) AS lost_revenue
    FROM accts a
    JOIN kept k ON a.customer_unique_id = k.customer_unique_id
    JOIN {{delivered_orders}} d ON d.customer_id = a.customer_id
    WHERE a.customer_id <> k.kept_id AND d.order_id IS NOT NULL
    GROUP BY 1
)
SELECT left(sha256(m.customer_unique_id), 16) AS customer_key,
       CAST(m.accounts AS BIGINT) AS accounts,
       CAST(COALESCE(l.lost_rows, 0) AS BIGINT) AS lost_rows,
       CAST(COALESCE(l.lost_revenue, 0) AS DECIMAL(28,2)) AS lost_revenue
FROM multi m LEFT JOIN lost l ON m.customer_unique_id = l.customer_unique_id
