-- Row count, distinct raw ids and null-or-blank ids of the three landing tables.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customer_ids,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS null_or_blank_customer_id
FROM customers
UNION ALL
SELECT 'acq_orders', count(*), count(DISTINCT customer_id),
       count(*) FILTER (WHERE customer_id IS NULL OR regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')
FROM acq_orders
UNION ALL
SELECT 'activity', count(*), count(DISTINCT customer_id),
       count(*) FILTER (WHERE customer_id IS NULL OR regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')
FROM activity
