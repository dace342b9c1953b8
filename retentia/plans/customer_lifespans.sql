-- Per customer with an active day: last active day offset and number of active days.
SELECT customer_id, any_value(first_seen_date) AS first_seen_date, any_value(customer_country) AS customer_country,
       any_value(taxonomy_business_category_group) AS taxonomy_business_category_group,
       CAST(max(days_since_first_activity) AS INTEGER) AS lifespan_days, CAST(count(*) AS BIGINT) AS active_days
FROM customer_day_activity WHERE is_active_on_date = 1 GROUP BY customer_id
