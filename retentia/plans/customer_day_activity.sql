-- customer_day_activity
SELECT * FROM customer_day_activity
