WITH accounts AS (
    SELECT
        timestamp::DATE AS event_date, transaction_type, account_id,
        count(*) AS total_transactions, sum(amount) AS total_amount
    FROM ${silver}
    GROUP BY ALL
)
SELECT
    event_date,
    transaction_type,
    (row_number() OVER (peers ORDER BY total_transactions DESC, account_id))::INTEGER
        AS account_rank,
    account_id,
    total_transactions,
    total_amount,
    total_transactions / sum(total_transactions) OVER peers AS transaction_share
FROM accounts
WINDOW peers AS (PARTITION BY event_date, transaction_type)
QUALIFY account_rank <= 10
