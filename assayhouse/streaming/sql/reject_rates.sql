SELECT
    date_trunc('hour', publish_time) AS publish_hour,
    count(*) AS messages,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'missing_field') AS missing_field,
    count(*) FILTER (verdict = 'wrong_type') AS wrong_type,
    count(*) FILTER (verdict = 'bad_timestamp') AS bad_timestamp,
    (messages - accepted) * 10 > messages AS alert
FROM (SELECT DISTINCT message_id, publish_time, verdict FROM ${inspected_messages})
GROUP BY publish_hour
