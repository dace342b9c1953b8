-- Share of customers whose lifespan reaches each day offset 0..180 (theta join, literal form).
, life AS (
    SELECT customer_id, max(days_since_first_activity) AS lifespan
    FROM fct_customer_daily WHERE is_active_on_date = 1 GROUP BY customer_id
), offsets AS (SELECT CAST(range AS INTEGER) AS day_offset FROM range(0, 181))
SELECT o.day_offset, CAST(count(l.customer_id) AS BIGINT) AS surviving_customers,
       round(count(l.customer_id)::DOUBLE / nullif((SELECT count(*) FROM life), 0), 4) AS survival_rate
FROM offsets o LEFT JOIN life l ON l.lifespan >= o.day_offset
GROUP BY o.day_offset
