-- Periods per duration up to 365 days.
SELECT duration_days, CAST(count(*) AS BIGINT) AS total_subscriptions
FROM fct_subscription_period WHERE duration_days IS NOT NULL AND duration_days <= 365 GROUP BY duration_days
