WITH landed AS (
    SELECT date_trunc('hour', landed_at) AS landed_hour, landed_at FROM ${bronze_rows}
),
calendar AS (
    SELECT unnest(generate_series(min(landed_hour), max(landed_hour), INTERVAL 1 HOUR))
        AS landed_hour
    FROM landed
),
hours AS (
    SELECT landed_hour, count(landed_at) AS landed_rows
    FROM calendar LEFT JOIN landed USING (landed_hour)
    GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN count(*) OVER earlier = 7 THEN avg(landed_rows) OVER earlier END
        AS baseline_rows
    FROM hours
    WINDOW earlier AS (
        PARTITION BY hour(landed_hour) ORDER BY landed_hour
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, coalesce(landed_rows * 2 < baseline_rows, false) AS alert FROM compared
