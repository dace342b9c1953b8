-- Cohort retention by country and category, with churned customers.
, cm AS (
    SELECT customer_id, CAST(date_trunc('month', first_seen_date) AS DATE) AS cohort_month,
           coalesce(customer_country, 'Unknown') AS customer_country, taxonomy_business_category_group
    FROM customer_master WHERE first_seen_date IS NOT NULL
), sizes AS (SELECT cohort_month, customer_country, taxonomy_business_category_group, count(*) AS cohort_size FROM cm GROUP BY ALL),
act AS (
    SELECT c.cohort_month, c.customer_country, c.taxonomy_business_category_group,
           CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', d.date_day) AS DATE)) AS INTEGER) AS month_index,
           count(DISTINCT d.customer_id) AS active_customers
    FROM cm c JOIN customer_day_activity d USING (customer_id) WHERE d.is_active_on_date = 1 GROUP BY ALL
)
SELECT a.cohort_month, a.customer_country, a.taxonomy_business_category_group, a.month_index,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST(s.cohort_size - a.active_customers AS BIGINT) AS churned_customers,
       round(a.active_customers::DOUBLE / s.cohort_size, 4) AS retention_rate
FROM act a JOIN sizes s USING (cohort_month, customer_country, taxonomy_business_category_group)
WHERE a.month_index >= 0
