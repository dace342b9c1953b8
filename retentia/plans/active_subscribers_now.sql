-- Open subscribers, active customers and all customers of the dimension.
SELECT CAST(count(*) FILTER (WHERE has_open_subscription = 1) AS BIGINT) AS open_subscribers,
       CAST(count(*) FILTER (WHERE is_active_customer = 1) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS total_customers
FROM dim_customer
