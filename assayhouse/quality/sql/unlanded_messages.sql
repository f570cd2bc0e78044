SELECT DISTINCT
    *,
    CASE WHEN transaction_id IN (SELECT transaction_id FROM bronze_transactions)
        THEN 'version_missing' ELSE 'id_missing'
    END AS status
FROM ${decoded_messages}
ANTI JOIN ${bronze_rows} USING (transaction_id, account_id, amount, transaction_type, timestamp)
