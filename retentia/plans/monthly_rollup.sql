-- Calendar-month rollup of the daily fact.
, d AS (SELECT CAST(date_trunc('month', date_day) AS DATE) AS month_start_date, * FROM fct_customer_daily),
daily AS (SELECT month_start_date, date_day, sum(is_active_on_date) AS a FROM d GROUP BY ALL),
act AS (SELECT month_start_date, count(DISTINCT customer_id) AS n FROM d WHERE is_active_on_date = 1 GROUP BY ALL),
nw AS (SELECT month_start_date, sum(is_new_customer) AS n FROM d GROUP BY ALL)
SELECT w.month_start_date, CAST(coalesce(any_value(act.n), 0) AS BIGINT) AS distinct_active_customers,
       CAST(any_value(nw.n) AS BIGINT) AS new_customers, avg(w.a) AS avg_daily_active
FROM daily w LEFT JOIN act USING (month_start_date) LEFT JOIN nw USING (month_start_date)
GROUP BY w.month_start_date
