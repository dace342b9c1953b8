-- standalone
-- Delivery log per feed and batch.
WITH a AS (
    SELECT batch_id, count(*) AS n, min(received_at) AS lo, max(received_at) AS hi,
           count(*) FILTER (WHERE regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank
    FROM activity_feed GROUP BY batch_id
), ad AS (SELECT batch_id, count(*) AS d FROM (SELECT DISTINCT * FROM activity_feed) GROUP BY batch_id),
c AS (
    SELECT batch_id, count(*) AS n, min(received_at) AS lo, max(received_at) AS hi,
           count(*) FILTER (WHERE regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blank
    FROM customer_feed GROUP BY batch_id
), cd AS (SELECT batch_id, count(*) AS d FROM (SELECT DISTINCT * FROM customer_feed) GROUP BY batch_id)
SELECT 'activity_feed' AS feed, a.batch_id, CAST(a.n AS BIGINT) AS rows, CAST(a.n - ad.d AS BIGINT) AS duplicate_rows,
       CAST(a.blank AS BIGINT) AS blank_customer_ids, a.lo AS first_received, a.hi AS last_received
FROM a JOIN ad USING (batch_id)
UNION ALL
SELECT 'customer_feed', c.batch_id, c.n, c.n - cd.d, c.blank, c.lo, c.hi FROM c JOIN cd USING (batch_id)
