-- All of Bronze, with times as UTC wall clocks.
SELECT * REPLACE (
    make_timestamp(epoch_us(timestamp)) AS timestamp,
    make_timestamp(epoch_us(landed_at)) AS landed_at
)
FROM bronze_transactions
