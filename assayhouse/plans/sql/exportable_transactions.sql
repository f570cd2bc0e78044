-- The Bronze rows that a message can carry.
SELECT transaction_id, account_id, amount, transaction_type, timestamp
FROM ${bronze_rows}
WHERE isfinite(amount) AND year(timestamp) BETWEEN 1 AND 9999
