WITH cells AS (
    SELECT
        make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
        unnest(['transaction_id', 'account_id', 'amount', 'transaction_type', 'timestamp'])
            AS column_name,
        unnest([transaction_id, account_id, amount, transaction_type, timestamp]) AS cell
    FROM upload_rows
),
daily AS (
    SELECT load_date, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows
    FROM cells
    GROUP BY ALL
),
rates AS (
    SELECT *, null_rows / total_rows AS null_rate, (
        SELECT sum(earlier.null_rows) / sum(earlier.total_rows)
        FROM daily AS earlier
        WHERE earlier.column_name = daily.column_name
            AND daily.load_date - earlier.load_date BETWEEN 1 AND 7
    ) AS baseline_rate
    FROM daily
)
SELECT *, coalesce(null_rate >= 0.05 AND null_rate > 2 * baseline_rate, false) AS alert FROM rates
