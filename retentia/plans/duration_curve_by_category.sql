-- Dense 0..365 duration counts and cumulative percent for known categories above 500 periods.
, bc AS (
    SELECT p.duration_days, coalesce(nullif(trim(d.taxonomy_business_category_group), ''), 'Unknown') AS category,
           count(*) AS total_subscriptions
    FROM fct_subscription_period p JOIN dim_customer d USING (customer_id)
    WHERE p.duration_days IS NOT NULL AND p.duration_days <= 365 GROUP BY ALL
), cats AS (
    SELECT category FROM bc WHERE category <> 'Unknown' GROUP BY category HAVING sum(total_subscriptions) > 500
), grid AS (
    SELECT c.category, CAST(r.range AS INTEGER) AS duration_days FROM cats c CROSS JOIN range(0, 366) r
), filled AS (
    SELECT g.category, g.duration_days, CAST(coalesce(b.total_subscriptions, 0) AS BIGINT) AS total_subscriptions
    FROM grid g LEFT JOIN bc b USING (category, duration_days)
)
SELECT *, CASE WHEN sum(total_subscriptions) OVER (PARTITION BY category) = 0 THEN 0.0
               ELSE 100.0 * sum(total_subscriptions) OVER (PARTITION BY category ORDER BY duration_days)
                    / sum(total_subscriptions) OVER (PARTITION BY category) END AS cumulative_pct
FROM filled
