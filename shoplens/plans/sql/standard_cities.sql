WITH spellings AS (
    SELECT customer_state, customer_city, CAST(COUNT(*) AS BIGINT) AS accounts
    FROM {{account_locations}} WHERE customer_city <> '' GROUP BY customer_state, customer_city
), folded AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(customer_city)), '[\s\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS place FROM spellings
)
SELECT customer_state, customer_city,
       first_value(customer_city) OVER (PARTITION BY customer_state, place ORDER BY accounts DESC, customer_city) AS standard_city,
       accounts
FROM folded
