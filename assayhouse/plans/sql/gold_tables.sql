-- Gold hourly, each row with its type's totals.
SELECT
    *,
    (sum(total_transactions) OVER (PARTITION BY transaction_type))::BIGINT AS type_transactions,
    sum(total_amount) OVER (PARTITION BY transaction_type) AS type_amount
FROM ${hourly_totals}
