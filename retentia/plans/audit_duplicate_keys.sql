-- Raw ids repeated in customers and in acq_orders (a NULL id counts as one value).
SELECT (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_customer_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM acq_orders GROUP BY customer_id HAVING count(*) > 1)) AS customers_with_multiple_acq_rows
