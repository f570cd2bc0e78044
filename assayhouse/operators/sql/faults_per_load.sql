WITH faults AS (
    SELECT
        load_id,
        5 - list_count([transaction_id, account_id, amount, transaction_type, timestamp])
            AS missing,
        amount IS NOT NULL AND typed_amount IS NULL AS bad_amount,
        timestamp IS NOT NULL AND event_time IS NULL AS bad_time
    FROM ${typed_uploads}
)
SELECT
    load_id,
    count(*) AS total_rows,
    sum(missing)::BIGINT AS missing_values,
    count(*) FILTER (bad_amount) AS mistyped_amounts,
    count(*) FILTER (bad_time) AS mistyped_timestamps,
    count(*) FILTER (missing > 0 OR bad_amount OR bad_time) AS bad_rows,
    bad_rows = 0 AS conforms
FROM faults
GROUP BY load_id
