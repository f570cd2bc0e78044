-- The least valid copy of each transaction.
SELECT *
FROM ${valid_transactions}
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY timestamp, amount, account_id, transaction_type
) = 1
