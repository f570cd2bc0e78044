WITH last_events AS (
    SELECT *
    FROM load_events
    WHERE target_table = 'bronze'
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT
    load_id,
    load_state,
    declared_rows,
    coalesce(lines, 0) AS received_rows,
    CASE
        WHEN event_id IS NULL THEN 'unannounced'
        WHEN load_state = 'FAILED' THEN 'failed'
        WHEN load_state != 'DONE' THEN 'unfinished'
        WHEN declared_rows IS NULL THEN 'unchecked'
        WHEN declared_rows != received_rows THEN 'mismatch'
        ELSE 'complete'
    END AS status
FROM last_events
FULL JOIN (SELECT load_id, count(*) AS lines FROM upload_rows GROUP BY load_id) USING (load_id)
