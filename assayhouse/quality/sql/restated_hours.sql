WITH valid AS (
    SELECT * FROM ${bronze_rows} WHERE amount > 0 AND isfinite(amount)
),
nightly_silver AS (
    -- Each id's survivor at the end of every day on which it has a copy.
    SELECT *
    FROM valid
    JOIN (SELECT DISTINCT transaction_id, timestamp::DATE AS day FROM valid) USING (transaction_id)
    WHERE landed_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, transaction_id ORDER BY timestamp, amount, account_id, transaction_type
    ) = 1
),
entries AS (
    SELECT true AS is_first, transaction_id, account_id, amount, transaction_type, timestamp
    FROM nightly_silver
    WHERE timestamp::DATE = day
    UNION ALL
    SELECT false, * FROM ${silver}
)
SELECT
    transaction_type,
    date_trunc('hour', timestamp) AS hour_window,
    count(*) FILTER (is_first) AS first_transactions,
    coalesce(sum(amount) FILTER (is_first), 0) AS first_amount,
    count(*) FILTER (NOT is_first) AS final_transactions,
    coalesce(sum(amount) FILTER (NOT is_first), 0) AS final_amount
FROM entries
GROUP BY ALL
HAVING count(*) != 2 * count(DISTINCT (transaction_id, amount))
