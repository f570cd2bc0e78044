SELECT
    transaction_type,
    count(*) AS total_transactions,
    sum(amount) AS total_amount,
    date_trunc('hour', timestamp) AS hour_window
FROM ${live_ledger_transactions}
WHERE amount > 0 AND account_id IS NOT NULL AND transaction_type IS NOT NULL
    AND timestamp IS NOT NULL
GROUP BY ALL
