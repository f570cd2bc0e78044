WITH repaired AS (
    SELECT DISTINCT
        *,
        try_cast(amount_text AS DOUBLE) AS amount,
        NOT amount_is_number
            AND regexp_full_match(amount_text, '[+-]?\d+(\.\d+)?') AS amount_repaired,
        regexp_replace(time_text, '^(\d{4})/(\d\d)/(\d\d)', '\1-\2-\3') AS hyphenated,
        hyphenated != time_text AS timestamp_repaired,
        regexp_extract(
            trim(hyphenated, ' '),
            '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?'
                || '(?:Z|([+-])(\d\d):([0-5]\d))?$',
            ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
        ) AS part,
        ('0' || part['hours'])::BIGINT * 60 + ('0' || part['minutes'])::BIGINT AS offset_minutes,
        CASE WHEN offset_minutes <= 18 * 60 AND part['day'] >= '0001' THEN
            try_cast(part['day'] || ' ' || part['clock'] AS TIMESTAMP)
                + to_microseconds(rpad(part['fraction'], 6, '0')::BIGINT)
                + to_minutes(if(part['sign'] = '-', offset_minutes, -offset_minutes))
        END AS timestamp
    FROM ${message_fields}
)
SELECT
    message_id, transaction_id, account_id, amount, transaction_type, timestamp,
    amount_repaired, timestamp_repaired
FROM repaired
WHERE (amount_repaired OR (amount_is_number AND timestamp_repaired))
    AND others_are_strings AND isfinite(amount) AND timestamp IS NOT NULL
