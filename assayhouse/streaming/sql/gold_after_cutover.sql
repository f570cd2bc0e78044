-- Gold over Bronze and the accepted messages together, beside the counts from Bronze alone.
WITH pooled AS (
    SELECT * FROM ${valid_transactions}
    UNION ALL BY NAME
    SELECT * FROM ${decoded_messages} WHERE amount > 0
),
survivors AS (
    SELECT * FROM pooled
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY timestamp, amount, account_id, transaction_type
    ) = 1
),
gold AS (
    SELECT
        transaction_type,
        count(*) AS total_transactions,
        sum(amount) AS total_amount,
        date_trunc('hour', timestamp) AS hour_window
    FROM survivors
    GROUP BY ALL
)
SELECT
    gold.*,
    (sum(gold.total_transactions) OVER of_type)::BIGINT AS type_transactions,
    sum(gold.total_amount) OVER of_type AS type_amount,
    coalesce(seeded.total_transactions, 0) AS seeded_transactions
FROM gold LEFT JOIN ${hourly_totals} AS seeded USING (transaction_type, hour_window)
WINDOW of_type AS (PARTITION BY transaction_type)
