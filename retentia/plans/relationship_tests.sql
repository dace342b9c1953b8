-- Reference, accepted-value and date-validity tests as failure counts.
SELECT 'stg_acq_orders' AS model, 'customer_id' AS column, 'relationships' AS check,
       CAST((SELECT count(*) FROM stg_acq_orders a WHERE a.customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL SELECT 'stg_activity', 'customer_id', 'relationships',
       (SELECT count(*) FROM stg_activity a WHERE a.customer_id IS NOT NULL AND a.customer_id <> '' AND a.customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'stg_customers', 'customer_country', 'accepted_values',
       (SELECT count(*) FROM stg_customers WHERE customer_country IS NOT NULL AND customer_country NOT IN ('Brazil', 'United Kingdom'))
UNION ALL SELECT 'stg_activity', 'from_date', 'date_validity', (SELECT count(*) FROM stg_activity WHERE is_from_date_parse_error = 1)
UNION ALL SELECT 'subscription_periods', 'end_date', 'date_validity', (SELECT count(*) FROM subscription_periods WHERE end_date < start_date)
