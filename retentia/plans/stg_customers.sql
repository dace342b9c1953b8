-- stg_customers
SELECT * FROM stg_customers
