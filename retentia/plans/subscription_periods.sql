-- subscription_periods
SELECT * FROM subscription_periods
