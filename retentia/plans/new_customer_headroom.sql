-- 0.99 quantile (linear interpolation) of the smoothed new customers, and 1.35 times it.
, daily AS (
    SELECT date_day, sum(is_active_on_date) AS a, sum(is_new_customer) AS n
    FROM fct_customer_daily GROUP BY date_day
), peak AS (
    SELECT date_day AS peak_day FROM daily ORDER BY a DESC, date_day LIMIT 1
), smooth AS (
    SELECT avg(n) OVER (ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_7d_ma
    FROM daily, peak WHERE date_day <= peak_day
)
SELECT quantile_cont(new_7d_ma, 0.99) AS new_7d_ma_p99, quantile_cont(new_7d_ma, 0.99) * 1.35 AS axis_max FROM smooth
