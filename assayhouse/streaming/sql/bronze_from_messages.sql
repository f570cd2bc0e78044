SELECT message_id, transaction_id, account_id, amount, transaction_type, timestamp, payload AS data
FROM ${inspected_messages}
WHERE verdict = 'accepted'
