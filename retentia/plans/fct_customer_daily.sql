-- fct_customer_daily
SELECT * FROM fct_customer_daily
