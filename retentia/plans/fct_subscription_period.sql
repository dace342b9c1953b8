-- fct_subscription_period
SELECT * FROM fct_subscription_period
