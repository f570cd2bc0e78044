SELECT
    account_id,
    timestamp::DATE AS event_date,
    count(*) AS total_transactions,
    sum(amount) AS total_amount,
    sum(if(transaction_type = 'DEPOSIT', amount, 0)) AS deposit_amount,
    sum(if(transaction_type = 'WITHDRAWAL', amount, 0)) AS withdrawal_amount,
    sum(if(transaction_type = 'PAYMENT', amount, 0)) AS payment_amount,
    sum(if(transaction_type = 'TRANSFER', amount, 0)) AS transfer_amount,
    sum(if(transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'PAYMENT', 'TRANSFER'), 0, amount))
        AS other_amount
FROM ${silver}
GROUP BY ALL
