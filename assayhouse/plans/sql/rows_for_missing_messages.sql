SELECT DISTINCT *
FROM ${bronze_from_messages}
WHERE message_id IN (SELECT message_id FROM ${unlanded_messages})
