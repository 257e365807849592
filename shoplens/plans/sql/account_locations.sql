WITH ordered AS (
    SELECT *, row_number() OVER () AS src_ord FROM shop_customers
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_ord) AS rn FROM ordered
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       trim(array_to_string(list_transform(regexp_extract_all(customer_city, '[\p{Lu}\p{Ll}\p{Lt}]*[^\p{Lu}\p{Ll}\p{Lt}]?'), lambda w: concat(upper(w[1]), lower(w[2:]))), ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS customer_city,
       trim(upper(customer_state), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS customer_state
FROM ranked WHERE rn = 1
