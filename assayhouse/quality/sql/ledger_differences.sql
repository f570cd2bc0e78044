SELECT * FROM (
    SELECT
        transaction_id,
        CASE
            WHEN booked AND silver.amount IS NULL THEN 'missing'
            WHEN NOT booked AND silver.amount IS NOT NULL THEN 'stale'
            WHEN booked IS NULL
                AND silver.timestamp >= (SELECT min(committed_at) FROM ${ledger_log})
                THEN 'unknown'
            WHEN booked AND (
                ledger.account_id IS DISTINCT FROM silver.account_id
                OR ledger.transaction_type IS DISTINCT FROM silver.transaction_type
                OR ledger.timestamp IS DISTINCT FROM silver.timestamp
                OR ledger.amount IS DISTINCT FROM try_cast(silver.amount::VARCHAR AS DECIMAL(18, 2))
            ) THEN 'different'
        END AS status,
        CASE WHEN booked THEN ledger.amount END AS ledger_amount,
        silver.amount AS silver_amount
    FROM (
        SELECT *, change_kind != 'D' AND coalesce(amount > 0, false) AS booked
        FROM ${latest_ledger_changes}
    ) AS ledger
    FULL JOIN ${silver} AS silver USING (transaction_id)
)
WHERE status IS NOT NULL
