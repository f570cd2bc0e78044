WITH hourly AS ${hourly_totals},
grid AS (
    SELECT
        transaction_type,
        unnest(range(TIMESTAMP '2024-02-12', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR))
            AS hour_window
    FROM (SELECT DISTINCT transaction_type FROM hourly)
),
filled AS (
    SELECT
        transaction_type,
        coalesce(total_transactions, 0) AS total_transactions,
        coalesce(total_amount, 0) AS total_amount,
        hour_window
    FROM grid LEFT JOIN hourly USING (transaction_type, hour_window)
)
SELECT
    *,
    (sum(total_transactions) OVER last_day)::BIGINT AS transactions_24h,
    sum(total_amount) OVER last_day AS amount_24h,
    lag(total_transactions, 168) OVER (PARTITION BY transaction_type ORDER BY hour_window)
        AS transactions_week_before
FROM filled
WINDOW last_day AS (PARTITION BY transaction_type ORDER BY hour_window ROWS 23 PRECEDING)
QUALIFY hour_window >= TIMESTAMP '2024-02-19'
