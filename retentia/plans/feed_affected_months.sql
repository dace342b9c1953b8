-- two builds
-- Months of the daily fact whose rows differ between the raw and the feed-merged build.
, changed AS (
    SELECT coalesce(o.customer_id, n.customer_id) AS customer_id, coalesce(o.date_day, n.date_day) AS date_day
    FROM fct_customer_daily_old o
    FULL OUTER JOIN fct_customer_daily_new n ON o.customer_id = n.customer_id AND o.date_day = n.date_day
    WHERE o.customer_id IS NULL OR n.customer_id IS NULL
       OR o.is_active_on_date IS DISTINCT FROM n.is_active_on_date
       OR o.subscription_count_on_date IS DISTINCT FROM n.subscription_count_on_date
       OR o.days_since_first_activity IS DISTINCT FROM n.days_since_first_activity
       OR o.is_new_customer IS DISTINCT FROM n.is_new_customer
       OR o.is_inactive_on_date IS DISTINCT FROM n.is_inactive_on_date
       OR o.customer_country IS DISTINCT FROM n.customer_country
       OR o.taxonomy_business_category_group IS DISTINCT FROM n.taxonomy_business_category_group
)
SELECT CAST(date_trunc('month', date_day) AS DATE) AS month_start_date, CAST(count(*) AS BIGINT) AS changed_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS changed_customers
FROM changed GROUP BY 1
