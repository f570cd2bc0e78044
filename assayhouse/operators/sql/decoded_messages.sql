SELECT message_id, publish_time, transaction_id, account_id, amount, transaction_type, timestamp
FROM ${inspected_messages}
WHERE verdict = 'accepted'
