-- standalone
-- Activity with each delivered term key replaced by its newest feed row (raw values).
WITH f AS (
    SELECT *, regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS kc, regexp_replace(subscription_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ks,
           regexp_replace(from_date, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS kf, regexp_replace(to_date, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS kt
    FROM activity_feed
), w AS (
    SELECT * FROM f
    QUALIFY row_number() OVER (PARTITION BY kc, ks, kf ORDER BY received_at DESC, batch_id DESC, kt IS NULL DESC, kt COLLATE "C" DESC,
                                customer_id COLLATE "C" DESC, subscription_id COLLATE "C" DESC, from_date COLLATE "C" DESC, to_date COLLATE "C" DESC) = 1
), a AS (
    SELECT *, regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS kc, regexp_replace(subscription_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ks,
           regexp_replace(from_date, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS kf
    FROM activity
)
SELECT customer_id, subscription_id, from_date, to_date FROM a
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.kc IS NOT DISTINCT FROM a.kc AND w.ks IS NOT DISTINCT FROM a.ks AND w.kf IS NOT DISTINCT FROM a.kf)
UNION ALL
SELECT customer_id, subscription_id, from_date, to_date FROM w
