-- Periods merged by full coverage (running latest end, open never ends).
, r AS (
    SELECT customer_id, subscription_id, from_date, to_date,
           max(coalesce(to_date, DATE '9999-12-31')) OVER (PARTITION BY customer_id, subscription_id ORDER BY from_date, to_date NULLS LAST
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM valid_activity
), g AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR from_date > reach + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id, subscription_id ORDER BY from_date, to_date NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM r
), p AS (
    SELECT customer_id, subscription_id, min(from_date) AS start_date,
           CASE WHEN bool_or(to_date IS NULL) THEN NULL ELSE max(to_date) END AS end_date, count(*) AS activity_rows
    FROM g GROUP BY customer_id, subscription_id, island
)
SELECT customer_id, subscription_id, start_date, end_date, end_date IS NULL AS is_active,
       CAST(coalesce(end_date, DATE '2024-08-16') - start_date AS INTEGER) AS duration_days, CAST(activity_rows AS BIGINT) AS activity_rows
FROM p
