-- Duration histogram up to 365 days by the customer's acquisition category.
SELECT p.duration_days, coalesce(nullif(trim(d.taxonomy_business_category_group), ''), 'Unknown') AS category,
       CAST(count(*) AS BIGINT) AS total_subscriptions
FROM fct_subscription_period p JOIN dim_customer d USING (customer_id)
WHERE p.duration_days IS NOT NULL AND p.duration_days <= 365
GROUP BY ALL
