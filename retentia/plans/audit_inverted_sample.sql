-- First 50 raw rows (binary order, nulls first) whose parsed end precedes the parsed start.
, r AS (
    SELECT customer_id, subscription_id, from_date, to_date,
           nullif(regexp_replace(from_date, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS ft,
           nullif(regexp_replace(to_date, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tt
    FROM activity
), p AS (
    SELECT *, CASE WHEN regexp_full_match(ft, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(ft, '%Y-%m-%d')::DATE END AS f,
              CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(tt, '%Y-%m-%d')::DATE END AS t
    FROM r
)
SELECT customer_id, subscription_id, from_date, to_date FROM p
WHERE f IS NOT NULL AND t IS NOT NULL AND t < f
ORDER BY customer_id COLLATE "C" NULLS FIRST, subscription_id COLLATE "C" NULLS FIRST, from_date COLLATE "C" NULLS FIRST, to_date COLLATE "C" NULLS FIRST
LIMIT 50
