-- Daily active and new customers up to the peak-active day (earliest on ties).
, daily AS (
    SELECT date_day, CAST(sum(is_active_on_date) AS BIGINT) AS daily_active_customers,
           CAST(sum(is_new_customer) AS BIGINT) AS daily_new_customers
    FROM fct_customer_daily GROUP BY date_day
), peak AS (
    SELECT date_day AS peak_day FROM daily ORDER BY daily_active_customers DESC, date_day LIMIT 1
)
SELECT d.* FROM daily d, peak WHERE d.date_day <= peak.peak_day
