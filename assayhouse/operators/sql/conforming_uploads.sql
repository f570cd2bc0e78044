SELECT
    row_id, load_id, transaction_id, account_id,
    typed_amount AS amount, transaction_type, event_time AS timestamp
FROM ${typed_uploads}
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL
    AND typed_amount IS NOT NULL AND event_time IS NOT NULL
