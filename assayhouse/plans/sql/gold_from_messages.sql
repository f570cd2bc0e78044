WITH landed AS (
    SELECT transaction_type, date_trunc('hour', timestamp) AS hour_window, count(*) AS bronze_rows
    FROM ${decoded_messages}
    GROUP BY ALL
)
SELECT
    hourly.*,
    (sum(total_transactions) OVER (PARTITION BY transaction_type))::BIGINT AS type_transactions,
    sum(total_amount) OVER (PARTITION BY transaction_type) AS type_amount,
    bronze_rows
FROM ${hourly_totals_from_messages} AS hourly
JOIN landed USING (transaction_type, hour_window)
