SELECT transaction_id, account_id, amount, transaction_type, timestamp
FROM ${decoded_messages}
WHERE amount > 0
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY timestamp, amount, account_id, transaction_type
) = 1
