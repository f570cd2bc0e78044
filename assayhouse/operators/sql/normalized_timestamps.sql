SELECT
    row_id,
    event_time,
    CASE WHEN timestamp IS NULL THEN 'missing' WHEN event_time IS NULL THEN 'invalid' ELSE 'ok' END
        AS status
FROM ${typed_uploads}
