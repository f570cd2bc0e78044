SELECT transaction_type, count(*) AS total_transactions, sum(amount) AS total_amount
FROM ${silver}
GROUP BY ALL
