-- Typed activity rows whose set id is not a cleaned customer id.
SELECT * FROM stg_activity a
WHERE a.customer_id IS NOT NULL AND a.customer_id <> ''
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = a.customer_id)
