WITH ranked AS (
    SELECT *, amount > 0 AND isfinite(amount) AS is_valid, row_number() OVER (
        PARTITION BY transaction_id, is_valid
        ORDER BY timestamp, amount, account_id, transaction_type
    ) AS place
    FROM ${bronze_rows}
)
SELECT
    timestamp::DATE AS event_date,
    transaction_type,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid AND place > 1) AS duplicate_rows,
    count(*) FILTER (is_valid AND place = 1) AS silver_rows,
    coalesce(sum(amount) FILTER (is_valid AND place > 1), 0) AS duplicate_amount,
    coalesce(sum(amount) FILTER (is_valid AND place = 1), 0) AS silver_amount
FROM ranked
GROUP BY ALL
