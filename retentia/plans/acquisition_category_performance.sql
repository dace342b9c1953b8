-- New customers per first-seen month and category, and the share active 30 / 90 / 180 days on.
, c AS (
    SELECT customer_id, CAST(date_trunc('month', first_seen_date) AS DATE) AS cohort_month,
           taxonomy_business_category_group AS category, first_seen_date
    FROM customer_master WHERE first_seen_date IS NOT NULL
), x AS (
    SELECT c.*,
        first_seen_date + 30 <= DATE '2024-08-16' AS e30, first_seen_date + 90 <= DATE '2024-08-16' AS e90,
        first_seen_date + 180 <= DATE '2024-08-16' AS e180,
        coalesce((SELECT max(is_active_on_date) FROM customer_day_activity d WHERE d.customer_id = c.customer_id AND d.date_day = c.first_seen_date + 30), 0) AS a30,
        coalesce((SELECT max(is_active_on_date) FROM customer_day_activity d WHERE d.customer_id = c.customer_id AND d.date_day = c.first_seen_date + 90), 0) AS a90,
        coalesce((SELECT max(is_active_on_date) FROM customer_day_activity d WHERE d.customer_id = c.customer_id AND d.date_day = c.first_seen_date + 180), 0) AS a180
    FROM c
)
SELECT cohort_month, category, CAST(count(*) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE e30) AS BIGINT) AS eligible_d30, CAST(count(*) FILTER (WHERE e30 AND a30 = 1) AS BIGINT) AS active_d30,
       round((count(*) FILTER (WHERE e30 AND a30 = 1))::DOUBLE / nullif(count(*) FILTER (WHERE e30), 0), 4) AS rate_d30,
       CAST(count(*) FILTER (WHERE e90) AS BIGINT) AS eligible_d90, CAST(count(*) FILTER (WHERE e90 AND a90 = 1) AS BIGINT) AS active_d90,
       round((count(*) FILTER (WHERE e90 AND a90 = 1))::DOUBLE / nullif(count(*) FILTER (WHERE e90), 0), 4) AS rate_d90,
       CAST(count(*) FILTER (WHERE e180) AS BIGINT) AS eligible_d180, CAST(count(*) FILTER (WHERE e180 AND a180 = 1) AS BIGINT) AS active_d180,
       round((count(*) FILTER (WHERE e180 AND a180 = 1))::DOUBLE / nullif(count(*) FILTER (WHERE e180), 0), 4) AS rate_d180
FROM x GROUP BY cohort_month, category
