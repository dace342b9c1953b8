-- Monday-start weekly rollup of the daily fact.
, d AS (SELECT CAST(date_trunc('week', date_day) AS DATE) AS week_start, * FROM fct_customer_daily),
daily AS (SELECT week_start, date_day, sum(is_active_on_date) AS a FROM d GROUP BY ALL)
SELECT w.week_start,
       CAST((SELECT count(DISTINCT customer_id) FROM d x WHERE x.week_start = w.week_start AND x.is_active_on_date = 1) AS BIGINT) AS distinct_active_customers,
       CAST((SELECT sum(is_new_customer) FROM d x WHERE x.week_start = w.week_start) AS BIGINT) AS new_customers,
       avg(w.a) AS avg_daily_active
FROM daily w GROUP BY w.week_start
