WITH gaps AS (
    SELECT lag(landed_at) OVER (ORDER BY landed_at) AS gap_start, landed_at AS gap_end
    FROM ${bronze_rows}
    QUALIFY gap_end > gap_start + INTERVAL 30 MINUTE
)
SELECT
    gap_start,
    gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_seconds,
    count(landed_at) AS delayed_rows
FROM gaps
LEFT JOIN ${bronze_rows} ON timestamp > gap_start AND timestamp < gap_end AND landed_at >= gap_end
GROUP BY ALL
