WITH lists AS (
    SELECT
        ['transaction_id string', 'account_id string', 'amount double', 'transaction_type string',
            'timestamp timestamp'] AS fields,
        ['transaction_type string', 'total_transactions bigint', 'total_amount double'] AS totals
),
tables AS (
    SELECT 'silver' AS table_name, fields AS entries FROM lists
    UNION ALL SELECT 'bronze', fields || ['data string'] FROM lists
    UNION ALL SELECT 'gold_by_type', totals FROM lists
    UNION ALL SELECT 'gold_hourly', totals || ['hour_window timestamp'] FROM lists
)
SELECT
    table_name,
    split_part(entry, ' ', 1) AS column_name,
    list_position(entries, entry)::INTEGER AS column_position,
    split_part(entry, ' ', 2) AS data_type,
    column_name NOT IN ('data', 'hour_window') AS required
FROM (SELECT *, unnest(entries) AS entry FROM tables)
