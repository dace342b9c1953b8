-- Trimmed ids whose rows name at least two distinct spelled countries.
, x AS (
    SELECT DISTINCT regexp_replace(customer_id, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS customer_id,
           CASE WHEN lower(c) = 'brazil' THEN 'Brazil' WHEN lower(c) = 'united kingdom' THEN 'United Kingdom' ELSE c END AS country
    FROM (SELECT customer_id, nullif(regexp_replace(customer_country, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS c FROM customers)
    WHERE c IS NOT NULL
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS distinct_countries, list_sort(list(country COLLATE "C")) AS country_values
FROM x GROUP BY customer_id HAVING count(*) >= 2
