WITH periods AS (
    SELECT
        grain,
        date_trunc(grain, hour_window)::DATE AS period_start,
        transaction_type,
        sum(total_transactions)::BIGINT AS total_transactions,
        sum(total_amount) AS total_amount,
        first(hour_window ORDER BY total_transactions DESC, hour_window) AS peak_hour
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ${hourly_totals})
    GROUP BY ALL
)
SELECT
    * EXCLUDE (peak_hour),
    total_amount / sum(total_amount) OVER (PARTITION BY grain, period_start) AS amount_share,
    peak_hour
FROM periods
