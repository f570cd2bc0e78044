-- Every delivery from the topic, with times as UTC wall clocks.
SELECT * REPLACE (
    make_timestamp(epoch_us(publish_time)) AS publish_time
)
FROM topic_messages
