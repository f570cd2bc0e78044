SELECT
    *,
    try_cast(amount_text AS DOUBLE) AS amount,
    regexp_extract(
        trim(time_text, ' '),
        '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
    ) AS part,
    ('0' || part['hours'])::BIGINT * 60 + ('0' || part['minutes'])::BIGINT AS offset_minutes,
    CASE WHEN offset_minutes <= 18 * 60 AND part['day'] >= '0001' THEN
        try_cast(part['day'] || ' ' || part['clock'] AS TIMESTAMP)
            + to_microseconds(rpad(part['fraction'], 6, '0')::BIGINT)
            + to_minutes(if(part['sign'] = '-', offset_minutes, -offset_minutes))
    END AS timestamp,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN list_count([transaction_id, account_id, amount_text, transaction_type, time_text]) < 5
            THEN 'missing_field'
        WHEN NOT (amount_is_number AND others_are_strings AND coalesce(isfinite(amount), false))
            THEN 'wrong_type'
        WHEN timestamp IS NULL THEN 'bad_timestamp'
        ELSE 'accepted'
    END AS verdict
FROM ${message_fields}
