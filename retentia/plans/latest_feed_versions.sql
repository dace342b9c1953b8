-- standalone
-- Newest delivery per trimmed term key, with delivery count and first receipt.
WITH k AS (
    SELECT regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS kc, regexp_replace(subscription_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ks,
           regexp_replace(from_date, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS kf, regexp_replace(to_date, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS kt,
           received_at, batch_id
    FROM activity_feed
), r AS (
    SELECT *, row_number() OVER (PARTITION BY kc, ks, kf ORDER BY received_at DESC, batch_id DESC, kt IS NULL DESC, kt COLLATE "C" DESC) AS rn,
           count(*) OVER (PARTITION BY kc, ks, kf) AS deliveries, min(received_at) OVER (PARTITION BY kc, ks, kf) AS first_received
    FROM k
)
SELECT kc AS customer_id, ks AS subscription_id, kf AS from_date, kt AS to_date, received_at, batch_id,
       CAST(deliveries AS BIGINT) AS deliveries, first_received
FROM r WHERE rn = 1
