SELECT
    transaction_id,
    landed_at,
    regexp_replace(data, '[Aa][Cc][Cc]-[0-9]+', 'ACC-XXXX', 'g') AS redacted_data,
    len(regexp_extract_all(data, '[Aa][Cc][Cc]-[0-9]+'))::INTEGER AS redactions
FROM ${bronze_rows}
WHERE data IS NOT NULL
