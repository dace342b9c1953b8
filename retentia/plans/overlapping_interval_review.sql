-- Valid rows overlapping an earlier row of the same subscription.
, r AS (
    SELECT customer_id, subscription_id, from_date, to_date,
           max(coalesce(to_date, DATE '9999-12-31')) OVER w AS reach,
           bool_or(to_date IS NULL) OVER w AS overlaps_open
    FROM valid_activity
    WINDOW w AS (PARTITION BY customer_id, subscription_id ORDER BY from_date, to_date NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, subscription_id, from_date, to_date, coalesce(overlaps_open, false) AS overlaps_open FROM r WHERE reach >= from_date
