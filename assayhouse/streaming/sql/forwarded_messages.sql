SELECT *
FROM (SELECT DISTINCT * FROM ${decoded_messages} WHERE amount > 0)
QUALIFY coalesce(
    lag(publish_time) OVER (PARTITION BY transaction_id ORDER BY publish_time, message_id)
        < publish_time - INTERVAL 1 HOUR,
    true
)
