WITH pooled AS (
    SELECT *, 'bronze' AS route FROM ${valid_transactions}
    UNION ALL
    SELECT * EXCLUDE (row_id, load_id), 'upload' FROM ${conforming_uploads} WHERE amount > 0
),
silver AS (
    SELECT *, count(DISTINCT route) OVER (PARTITION BY transaction_id) AS routes
    FROM pooled
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY timestamp, amount, account_id, transaction_type
    ) = 1
)
SELECT
    timestamp::DATE AS event_date,
    transaction_type,
    count(*) AS total_transactions,
    sum(amount) AS total_amount,
    count(*) FILTER (routes = 1 AND route = 'bronze') AS bronze_only,
    count(*) FILTER (routes = 1 AND route = 'upload') AS upload_only,
    count(*) FILTER (routes = 2) AS in_both
FROM silver
GROUP BY ALL
