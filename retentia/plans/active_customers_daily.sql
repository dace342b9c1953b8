-- Active and panel customers per day of the daily fact.
SELECT date_day, CAST(sum(is_active_on_date) AS BIGINT) AS active_customers, CAST(count(*) AS BIGINT) AS panel_customers
FROM fct_customer_daily GROUP BY date_day
