-- Interval quality counts over all activity rows, dates parsed as in staging.
SELECT CAST(count(*) AS BIGINT) AS total_activity_rows,
       CAST(count(*) FILTER (WHERE subscription_id IS NULL OR subscription_id = '') AS BIGINT) AS null_or_blank_subscription_id,
       CAST(count(*) FILTER (WHERE from_date IS NULL) AS BIGINT) AS null_from_date,
       CAST(count(*) FILTER (WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date < from_date) AS BIGINT) AS inverted_intervals,
       CAST(count(*) FILTER (WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date = from_date) AS BIGINT) AS zero_duration_intervals,
       CAST(count(*) FILTER (WHERE to_date IS NULL) AS BIGINT) AS open_intervals
FROM activity_typed
