WITH kept AS (
    SELECT *, date_trunc('hour', timestamp) + INTERVAL 2 HOUR AS deadline
    FROM ${decoded_messages}
    WHERE amount > 0 AND publish_time < deadline
    QUALIFY row_number() OVER (
        PARTITION BY deadline, transaction_id
        ORDER BY timestamp, amount, account_id, transaction_type
    ) = 1
)
SELECT
    transaction_type,
    count(*) AS total_transactions,
    sum(amount) AS total_amount,
    date_trunc('hour', timestamp) AS hour_window
FROM kept
WHERE deadline <= (SELECT max(publish_time) FROM ${topic_deliveries})
GROUP BY ALL
