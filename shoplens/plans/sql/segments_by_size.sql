SELECT CAST(row_number() OVER (ORDER BY customers DESC, customer_segment) AS BIGINT) AS position,
       customer_segment, customers
FROM {{segment_counts}}
