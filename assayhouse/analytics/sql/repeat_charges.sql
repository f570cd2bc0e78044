SELECT
    *,
    lag(transaction_id) OVER alike AS previous_id,
    epoch_us(timestamp) - epoch_us(lag(timestamp) OVER alike) AS gap_us
FROM ${silver}
WINDOW alike AS (PARTITION BY account_id, transaction_type, amount
    ORDER BY timestamp, transaction_id)
QUALIFY gap_us <= 60000000
