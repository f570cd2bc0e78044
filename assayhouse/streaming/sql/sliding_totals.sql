SELECT
    transaction_type,
    date_trunc('hour', timestamp) + to_minutes(15 * (minute(timestamp) // 15 - back))
        AS window_start,
    count(*) AS total_transactions,
    sum(amount) AS total_amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ${silver_from_messages})
GROUP BY ALL
