-- Rows whose raw, non-blank id is not a raw customers id.
SELECT (SELECT CAST(count(*) AS BIGINT) FROM acq_orders a WHERE a.customer_id IS NOT NULL AND regexp_replace(a.customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
           AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)) AS acq_orphan_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM activity a WHERE a.customer_id IS NOT NULL AND regexp_replace(a.customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
           AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)) AS activity_orphan_rows
