WITH silver AS (
    SELECT * REPLACE (amount::DOUBLE AS amount)
    FROM ${ledger_log}
    WHERE change_kind = 'I' AND amount > 0 AND year(timestamp) BETWEEN 1 AND 9999
        AND account_id IS NOT NULL AND transaction_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY timestamp, amount, account_id, transaction_type
    ) = 1
),
hourly AS (
    SELECT
        transaction_type,
        count(*) AS total_transactions,
        sum(amount) AS total_amount,
        date_trunc('hour', timestamp) AS hour_window
    FROM silver
    GROUP BY ALL
)
SELECT
    *,
    (sum(total_transactions) OVER (PARTITION BY transaction_type))::BIGINT AS type_transactions,
    sum(total_amount) OVER (PARTITION BY transaction_type) AS type_amount
FROM hourly
