WITH daily AS (
    SELECT
        publish_time::DATE AS publish_date,
        field.key AS field_name,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
        END AS json_type,
        count(DISTINCT message_id) AS messages
    FROM ${well_formed_payloads}, json_each(document) AS field
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN field_name = 'amount' THEN if(json_type = 'number', 'declared', 'wrong_type')
        WHEN field_name IN ('transaction_id', 'account_id', 'transaction_type', 'timestamp')
            THEN if(json_type = 'string', 'declared', 'wrong_type')
        ELSE 'undeclared'
    END AS status,
    min(publish_date) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM daily
