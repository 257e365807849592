WITH p AS (
    SELECT customer_city, customer_state, COUNT(*) AS accounts
    FROM {{account_locations}}
    WHERE customer_city IS NOT NULL AND customer_city <> '' AND customer_state IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_city, customer_state, CAST(accounts AS BIGINT) AS accounts
FROM p
WHERE customer_city IN (SELECT customer_city FROM p GROUP BY 1 HAVING COUNT(*) >= 2)
