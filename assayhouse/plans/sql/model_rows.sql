SELECT *, transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'PAYMENT', 'TRANSFER') AS type_accepted
FROM (
    SELECT 'gold_by_type' AS model, *, NULL::TIMESTAMP AS hour_window FROM ${totals_by_type}
    UNION ALL
    SELECT 'gold_hourly', * FROM ${hourly_totals}
)
