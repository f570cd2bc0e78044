WITH lags AS (
    SELECT landed_at::DATE AS landed_date, epoch_us(landed_at) - epoch_us(timestamp) AS lag_us
    FROM ${bronze_rows}
)
SELECT
    landed_date,
    count(*) AS landed_rows,
    count(*) FILTER (lag_us > 3600000000) AS late_rows,
    count(*) FILTER (lag_us < 0) AS future_rows,
    list(lag_us ORDER BY lag_us)[(50 * count(*) + 99) // 100] AS p50_lag_us,
    list(lag_us ORDER BY lag_us)[(95 * count(*) + 99) // 100] AS p95_lag_us,
    list(lag_us ORDER BY lag_us)[(99 * count(*) + 99) // 100] AS p99_lag_us,
    max(lag_us) AS max_lag_us
FROM lags
GROUP BY landed_date
