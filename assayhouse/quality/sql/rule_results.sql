WITH checked AS (
    SELECT 'bronze' AS source_name, transaction_id, account_id, amount, transaction_type
    FROM bronze_transactions
    UNION ALL
    SELECT 'upload', transaction_id, account_id, typed_amount, transaction_type
    FROM ${typed_uploads}
),
outcomes AS (
    SELECT source_name, MAP {
        'id_not_null': transaction_id IS NOT NULL,
        'id_unique': count(transaction_id) OVER (PARTITION BY source_name, transaction_id) = 1,
        'account_not_null': account_id IS NOT NULL,
        'amount_positive': amount > 0 AND isfinite(amount),
        'type_known': transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'PAYMENT', 'TRANSFER')
    } AS holds
    FROM checked
),
report AS (
    SELECT
        source_name,
        unnest(['id_not_null', 'id_unique', 'account_not_null', 'amount_positive', 'type_known'])
            AS rule_name
    FROM (SELECT unnest(['bronze', 'upload']) AS source_name)
)
SELECT
    source_name,
    rule_name,
    count(holds) AS checked_rows,
    count(holds) FILTER (holds[rule_name] IS NOT TRUE) AS failed_rows,
    failed_rows = 0 AS passed
FROM report LEFT JOIN outcomes USING (source_name)
GROUP BY source_name, rule_name
