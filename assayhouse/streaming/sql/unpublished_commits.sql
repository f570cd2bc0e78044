SELECT change_id, transaction_id, committed_at
FROM ${ledger_log} AS change
WHERE change_kind = 'I'
    AND committed_at + INTERVAL 10 MINUTE < (SELECT max(publish_time) FROM ${topic_deliveries})
    AND NOT EXISTS (
        SELECT 1
        FROM ${decoded_messages} AS message
        WHERE message.transaction_id = change.transaction_id
            AND abs(epoch_us(message.publish_time) - epoch_us(change.committed_at)) <= 600000000
    )
