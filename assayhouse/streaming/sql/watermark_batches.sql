-- Each ten minutes of publishing, with the watermark that the earlier ones set and its drops.
WITH deliveries AS (
    SELECT
        time_bucket(INTERVAL 10 MINUTE, publish_time) AS batch_start,
        timestamp,
        verdict = 'accepted' AND amount > 0 AS is_usable,
        timestamp > publish_time + INTERVAL 1 HOUR AS is_ahead
    FROM ${inspected_messages}
),
marked AS (
    SELECT *, max(timestamp) FILTER (is_usable AND NOT is_ahead) OVER (
        ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) - INTERVAL 1 HOUR AS watermark
    FROM deliveries
)
SELECT
    batch_start,
    watermark,
    count(*) AS input_rows,
    count(*) FILTER (is_usable) AS usable_rows,
    count(*) FILTER (is_usable AND is_ahead) AS future_rows_dropped,
    count(*) FILTER (
        is_usable AND NOT is_ahead AND date_trunc('hour', timestamp) + INTERVAL 1 HOUR <= watermark
    ) AS late_rows_dropped
FROM marked
GROUP BY ALL
