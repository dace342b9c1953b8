-- customer_master
SELECT * FROM customer_master
