SELECT customer_state, CAST(rnk AS INTEGER) AS rank, customer_key, total_revenue, total_orders
FROM (
    SELECT customer_state, customer_key, total_revenue, total_orders,
           row_number() OVER (PARTITION BY customer_state ORDER BY total_revenue DESC, customer_key) AS rnk
    FROM {{customer_dimension}}
)
WHERE rnk <= 5
