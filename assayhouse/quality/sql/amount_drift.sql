WITH placed AS (
    -- A row counts for its own day (0) and for the baseline of the seven days after it.
    SELECT
        transaction_type,
        timestamp::DATE + days_later::INTEGER AS event_date,
        days_later,
        len([cut FOR cut IN [10, 50, 100, 250, 500, 1000, 5000] IF amount >= cut]) AS band
    FROM (SELECT *, unnest(range(8)) AS days_later FROM ${silver})
),
days AS (
    SELECT
        transaction_type,
        event_date,
        count(*) FILTER (days_later = 0) AS day_rows,
        count(*) FILTER (days_later > 0) AS baseline_rows,
        histogram(band) FILTER (days_later = 0) AS day_bands,
        histogram(band) FILTER (days_later > 0) AS baseline_bands
    FROM placed
    GROUP BY ALL
    HAVING day_rows > 0 AND baseline_rows > 0
),
shares AS (
    SELECT
        *,
        (coalesce(day_bands[band], 0) + 1) / (day_rows + 8) AS p,
        (coalesce(baseline_bands[band], 0) + 1) / (baseline_rows + 8) AS q
    FROM (SELECT *, unnest(range(8)) AS band FROM days)
)
SELECT transaction_type, event_date, day_rows, baseline_rows, sum((p - q) * ln(p / q)) AS drift
FROM shares
GROUP BY ALL
