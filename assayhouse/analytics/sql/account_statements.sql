SELECT
    *,
    row_number() OVER so_far AS line_number,
    sum(if(transaction_type = 'DEPOSIT', amount, 0)) OVER so_far AS paid_in,
    sum(if(transaction_type IN ('WITHDRAWAL', 'PAYMENT', 'TRANSFER'), amount, 0)) OVER so_far
        AS paid_out
FROM ${silver}
WINDOW so_far AS (PARTITION BY account_id ORDER BY timestamp, transaction_id)
