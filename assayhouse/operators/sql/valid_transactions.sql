-- Bronze's transactions with a finite amount above zero.
SELECT transaction_id, account_id, amount, transaction_type, timestamp
FROM ${bronze_rows}
WHERE amount > 0 AND isfinite(amount)
