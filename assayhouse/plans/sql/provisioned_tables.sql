SELECT
    *,
    CASE table_name
        WHEN 'bronze' THEN (SELECT count(*) FROM bronze_transactions)
        WHEN 'silver' THEN (SELECT count(*) FROM ${silver})
        WHEN 'gold_hourly' THEN (SELECT count(*) FROM ${hourly_totals})
        ELSE 0
    END AS row_count
FROM ${declared_columns}
