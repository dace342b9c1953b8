-- Country and category values of the customer dimension with customer counts.
SELECT 'country' AS dimension, coalesce(customer_country, 'Unknown') AS value, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE is_active_customer = 1) AS BIGINT) AS active_customers
FROM dim_customer GROUP BY 2
UNION ALL
SELECT 'category', taxonomy_business_category_group, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE is_active_customer = 1) AS BIGINT)
FROM dim_customer GROUP BY 2
