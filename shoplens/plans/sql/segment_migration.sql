SELECT b.customer_segment AS segment_before,
       a.customer_segment AS segment_after,
       CAST(COUNT(*) AS BIGINT) AS persons
FROM {{dimension_as_of}} b
FULL OUTER JOIN {{customer_dimension}} a ON b.customer_key = a.customer_key
GROUP BY 1, 2
