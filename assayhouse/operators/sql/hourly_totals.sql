SELECT
    transaction_type,
    count(*) AS total_transactions,
    sum(amount) AS total_amount,
    date_trunc('hour', timestamp) AS hour_window
FROM ${silver}
GROUP BY ALL
