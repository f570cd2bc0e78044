WITH lines AS (
    SELECT
        date_trunc('day', make_timestamp(epoch_us(loaded_at)))::TIMESTAMP AS period_start,
        list_count([transaction_id, account_id, amount, transaction_type, timestamp]) AS fields
    FROM upload_rows
),
calendar AS (
    SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 DAY))
        AS period_start
    FROM lines
),
days AS (
    SELECT
        period_start,
        count(fields) AS total_rows,
        count(*) FILTER (fields < 5) AS incomplete_rows,
        avg(total_rows) OVER earlier AS baseline_rows,
        sum(incomplete_rows) OVER earlier / nullif(sum(total_rows) OVER earlier, 0)
            AS baseline_incomplete_share
    FROM calendar LEFT JOIN lines USING (period_start)
    GROUP BY period_start
    WINDOW earlier AS (ORDER BY period_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    coalesce(total_rows * 2 < baseline_rows, false) AS volume_alert,
    coalesce(incomplete_rows / nullif(total_rows, 0) > 2 * baseline_incomplete_share, false)
        AS null_alert
FROM days
