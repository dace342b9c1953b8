-- Running percent of the duration histogram.
, h AS (
    SELECT duration_days, CAST(count(*) AS BIGINT) AS total_subscriptions
    FROM fct_subscription_period WHERE duration_days IS NOT NULL AND duration_days <= 365 GROUP BY duration_days
)
SELECT duration_days, total_subscriptions,
       100.0 * sum(total_subscriptions) OVER (ORDER BY duration_days) / sum(total_subscriptions) OVER () AS cumulative_pct
FROM h
