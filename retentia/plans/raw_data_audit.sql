-- Nine critical checks with PASS / FAIL and the overall verdict.
, checks AS (
    SELECT 'customers_blank_id' AS "check", (SELECT count(*) FROM customers WHERE customer_id IS NULL OR regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS count
    UNION ALL SELECT 'acq_orders_blank_id', (SELECT count(*) FROM acq_orders WHERE customer_id IS NULL OR regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')
    UNION ALL SELECT 'activity_blank_id', (SELECT count(*) FROM activity WHERE customer_id IS NULL OR regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')
    UNION ALL SELECT 'customers_duplicate_ids', (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1))
    UNION ALL SELECT 'acq_orders_orphan_rows', (SELECT count(*) FROM acq_orders a WHERE a.customer_id IS NOT NULL AND regexp_replace(a.customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id))
    UNION ALL SELECT 'activity_orphan_rows', (SELECT count(*) FROM activity a WHERE a.customer_id IS NOT NULL AND regexp_replace(a.customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id))
    UNION ALL SELECT 'activity_blank_subscription_id', (SELECT count(*) FROM activity_typed WHERE subscription_id IS NULL OR subscription_id = '')
    UNION ALL SELECT 'activity_null_from_date', (SELECT count(*) FROM activity_typed WHERE from_date IS NULL)
    UNION ALL SELECT 'activity_inverted_intervals', (SELECT count(*) FROM activity_typed WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date < from_date)
)
SELECT "check", CAST(count AS BIGINT) AS count, CASE WHEN count > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM checks
UNION ALL
SELECT 'overall', CAST(count(*) FILTER (WHERE count > 0) AS BIGINT), CASE WHEN bool_or(count > 0) THEN 'FAIL' ELSE 'PASS' END FROM checks
