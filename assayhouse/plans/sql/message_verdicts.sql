SELECT message_id, verdict, count(*) AS deliveries
FROM ${inspected_messages}
GROUP BY ALL
