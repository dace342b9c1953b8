-- Outer white space and distinct raw spellings of country and category.
SELECT (SELECT CAST(count(*) FILTER (WHERE customer_country IS NOT NULL AND customer_country <> regexp_replace(customer_country, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS BIGINT) FROM customers) AS country_with_outer_whitespace,
       (SELECT CAST(count(DISTINCT customer_country) AS BIGINT) FROM customers) AS distinct_country_values,
       (SELECT CAST(count(*) FILTER (WHERE taxonomy_business_category_group IS NOT NULL AND taxonomy_business_category_group <> regexp_replace(taxonomy_business_category_group, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS BIGINT) FROM acq_orders) AS category_with_outer_whitespace,
       (SELECT CAST(count(DISTINCT taxonomy_business_category_group) AS BIGINT) FROM acq_orders) AS distinct_category_values
