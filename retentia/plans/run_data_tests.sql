-- The 23 declared not_null and unique tests as failure counts.
, t AS (
    SELECT 'customers' AS model, 'customer_id' AS "column", 'not_null' AS "check", (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'acq_orders', 'customer_id', 'not_null', (SELECT count(*) FROM acq_orders WHERE customer_id IS NULL)
    UNION ALL SELECT 'activity', 'customer_id', 'not_null', (SELECT count(*) FROM activity WHERE customer_id IS NULL)
    UNION ALL SELECT 'activity', 'subscription_id', 'not_null', (SELECT count(*) FROM activity WHERE subscription_id IS NULL)
    UNION ALL SELECT 'activity', 'from_date', 'not_null', (SELECT count(*) FROM activity WHERE from_date IS NULL)
    UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'stg_acq_orders', 'customer_id', 'not_null', (SELECT count(*) FROM stg_acq_orders WHERE customer_id IS NULL)
    UNION ALL SELECT 'stg_activity', 'customer_id', 'not_null', (SELECT count(*) FROM stg_activity WHERE customer_id IS NULL)
    UNION ALL SELECT 'stg_activity', 'from_date', 'not_null', (SELECT count(*) FROM stg_activity WHERE from_date IS NULL)
    UNION ALL SELECT 'customer_master', 'customer_id', 'not_null', (SELECT count(*) FROM customer_master WHERE customer_id IS NULL)
    UNION ALL SELECT 'subscription_periods', 'customer_id', 'not_null', (SELECT count(*) FROM subscription_periods WHERE customer_id IS NULL)
    UNION ALL SELECT 'subscription_periods', 'subscription_id', 'not_null', (SELECT count(*) FROM subscription_periods WHERE subscription_id IS NULL)
    UNION ALL SELECT 'date_spine', 'date_day', 'not_null', (SELECT count(*) FROM date_spine WHERE date_day IS NULL)
    UNION ALL SELECT 'customer_day_activity', 'customer_id', 'not_null', (SELECT count(*) FROM customer_day_activity WHERE customer_id IS NULL)
    UNION ALL SELECT 'dim_customer', 'customer_id', 'not_null', (SELECT count(*) FROM dim_customer WHERE customer_id IS NULL)
    UNION ALL SELECT 'dim_date', 'date_day', 'not_null', (SELECT count(*) FROM dim_date WHERE date_day IS NULL)
    UNION ALL SELECT 'fct_customer_daily', 'customer_id', 'not_null', (SELECT count(*) FROM fct_customer_daily WHERE customer_id IS NULL)
    UNION ALL SELECT 'fct_customer_daily', 'date_day', 'not_null', (SELECT count(*) FROM fct_customer_daily WHERE date_day IS NULL)
    UNION ALL SELECT 'stg_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'customer_master', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'date_spine', 'date_day', 'unique', (SELECT count(*) FROM (SELECT date_day FROM date_spine WHERE date_day IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_customer', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'date_day', 'unique', (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures FROM t
