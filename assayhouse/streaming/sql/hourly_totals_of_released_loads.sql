WITH silver AS (
    SELECT *
    FROM ${conforming_uploads}
    WHERE amount > 0 AND load_id IN (
        SELECT load_id FROM load_events WHERE target_table = 'bronze' AND load_state = 'DONE'
    )
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY timestamp, amount, account_id, transaction_type
    ) = 1
)
SELECT
    transaction_type,
    count(*) AS total_transactions,
    sum(amount) AS total_amount,
    date_trunc('hour', timestamp) AS hour_window
FROM silver
GROUP BY ALL
