-- Cleaned customers whose country is set but not an accepted value.
SELECT customer_id, customer_country FROM stg_customers
WHERE customer_country IS NOT NULL AND customer_country NOT IN ('Brazil', 'United Kingdom')
