-- One row per transaction type. Withdrawals add to their total like any other type.
SELECT
    transaction_type,
    count(*) AS total_transactions,
    sum(amount) AS total_amount
FROM IDENTIFIER(:silver)
GROUP BY transaction_type
