-- standalone
-- Customers with each delivered trimmed id replaced by its newest feed row.
WITH w AS (
    SELECT *, regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
                               ORDER BY received_at DESC, batch_id DESC, customer_country IS NULL, customer_country COLLATE "C", customer_id COLLATE "C") = 1
)
SELECT customer_id, customer_country FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.k = regexp_replace(c.customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
UNION ALL
SELECT customer_id, customer_country FROM w
