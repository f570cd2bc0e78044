SELECT
    transaction_id,
    count(*) AS copies,
    count(DISTINCT (timestamp, amount, account_id, transaction_type)) AS versions,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    first(amount ORDER BY timestamp, amount) AS kept_amount,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT account_id) > 1 THEN 'account_id' END,
        CASE WHEN count(DISTINCT amount) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT timestamp) > 1 THEN 'timestamp' END,
        CASE WHEN count(DISTINCT transaction_type) > 1 THEN 'transaction_type' END
    ) AS differing_fields
FROM ${valid_transactions}
GROUP BY transaction_id
HAVING versions > 1
