-- Net churn per calendar month from actives on its first and last day.
, daily AS (SELECT date_day, sum(is_active_on_date) AS a FROM fct_customer_daily GROUP BY date_day),
months AS (SELECT DISTINCT month_start_date FROM date_spine)
SELECT m.month_start_date, CAST(coalesce(f.a, 0) AS BIGINT) AS start_active, CAST(coalesce(l.a, 0) AS BIGINT) AS end_active,
       CASE WHEN coalesce(f.a, 0) > 0 THEN 1 - coalesce(l.a, 0)::DOUBLE / f.a END AS churn_rate
FROM months m
LEFT JOIN daily f ON f.date_day = m.month_start_date
LEFT JOIN daily l ON l.date_day = last_day(m.month_start_date)
