-- The least copy of each transaction, valid or not.
SELECT
    transaction_id, account_id, amount, transaction_type, timestamp,
    count(*) OVER (PARTITION BY transaction_id) AS copies
FROM ${bronze_rows}
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY timestamp, amount, account_id, transaction_type
) = 1
