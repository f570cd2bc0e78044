SELECT
    transaction_id,
    account_id,
    timestamp,
    count(*) OVER last_hour AS transactions_1h,
    sum(amount) OVER last_hour AS amount_1h,
    count(*) OVER last_day AS transactions_24h,
    sum(amount) OVER last_day AS amount_24h
FROM ${silver}
WINDOW
    last_hour AS (PARTITION BY account_id ORDER BY epoch_us(timestamp) RANGE 3599999999 PRECEDING),
    last_day AS (PARTITION BY account_id ORDER BY epoch_us(timestamp) RANGE 86399999999 PRECEDING)
