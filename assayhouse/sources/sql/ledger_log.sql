-- Each change of the ledger once, with times as UTC wall clocks.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(committed_at)) AS committed_at,
    make_timestamp(epoch_us(timestamp)) AS timestamp
)
FROM ledger_changes
