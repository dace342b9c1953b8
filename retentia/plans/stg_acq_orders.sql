-- stg_acq_orders
SELECT * FROM stg_acq_orders
