-- One row per transaction type and UTC hour. Unlike date_trunc, window ignores the session zone.
SELECT
    transaction_type,
    count(*) AS total_transactions,
    sum(amount) AS total_amount,
    window.start AS hour_window
FROM IDENTIFIER(:silver)
GROUP BY transaction_type, window(timestamp, '1 hour')
