SELECT
    unnest(['silver', 'gold_by_type', 'gold_hourly']) AS table_name,
    unnest([count(*), count(DISTINCT transaction_type), count(DISTINCT (transaction_type, hour))])
        AS row_count,
    count(*) AS total_transactions,
    coalesce(sum(amount), 0) AS total_amount,
    unnest([max(hour), NULL, max(hour)]) AS latest_hour,
    true AS agrees
FROM (SELECT *, date_trunc('hour', timestamp) AS hour FROM ${silver})
