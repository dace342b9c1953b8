-- Cumulative churn percent and survival rate at milestone days.
, h AS (
    SELECT duration_days FROM fct_subscription_period WHERE duration_days IS NOT NULL AND duration_days <= 365
), life AS (
    SELECT customer_id, max(days_since_first_activity) AS lifespan
    FROM fct_customer_daily WHERE is_active_on_date = 1 GROUP BY customer_id
), m AS (SELECT * FROM (VALUES (7), (30), (90), (180), (270), (365)) v(milestone_day))
SELECT m.milestone_day,
       100.0 * (SELECT count(*) FROM h WHERE duration_days <= m.milestone_day) / (SELECT count(*) FROM h) AS cumulative_churn_pct,
       CASE WHEN m.milestone_day <= 180 THEN
           round((SELECT count(*) FROM life WHERE lifespan >= m.milestone_day)::DOUBLE / (SELECT count(*) FROM life), 4)
       END AS survival_rate
FROM m
