-- Periods numbered in time order per subscription; later ones flagged.
SELECT *, CAST(row_number() OVER w AS INTEGER) AS period_number, CAST(CASE WHEN row_number() OVER w > 1 THEN 1 ELSE 0 END AS INTEGER) AS reactivation_flag
FROM subscription_periods
WINDOW w AS (PARTITION BY customer_id, subscription_id ORDER BY start_date, end_date NULLS LAST)
