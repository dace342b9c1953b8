-- New customers per calendar month, country and category.
SELECT CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
       coalesce(nullif(trim(customer_country), ''), 'Unknown') AS customer_country,
       coalesce(nullif(trim(taxonomy_business_category_group), ''), 'Unknown') AS category,
       CAST(sum(is_new_customer) AS BIGINT) AS new_customers
FROM fct_customer_daily GROUP BY ALL HAVING sum(is_new_customer) > 0
