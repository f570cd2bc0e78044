-- Every delivery with its five fields as text, and what their JSON types are.
SELECT
    *,
    document ->> 'transaction_id' AS transaction_id,
    document ->> 'account_id' AS account_id,
    document ->> 'amount' AS amount_text,
    document ->> 'transaction_type' AS transaction_type,
    document ->> 'timestamp' AS time_text,
    json_type(document, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS amount_is_number,
    json_type(document, ['$.transaction_id', '$.account_id', '$.transaction_type', '$.timestamp'])
        = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR'] AS others_are_strings
FROM ${well_formed_payloads}
