-- Each uploaded line, with its amount and time where they can be read.
SELECT
    *,
    try_cast(trim(amount, ' ') AS DOUBLE) AS number,
    CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?\d+(\.\d+)?') AND isfinite(number)
        THEN number
    END AS typed_amount,
    regexp_extract(
        trim(timestamp, ' '),
        '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
    ) AS part,
    ('0' || part['hours'])::BIGINT * 60 + ('0' || part['minutes'])::BIGINT AS offset_minutes,
    CASE WHEN offset_minutes <= 18 * 60 AND part['day'] >= '0001' THEN
        try_cast(part['day'] || ' ' || part['clock'] AS TIMESTAMP)
            + to_microseconds(rpad(part['fraction'], 6, '0')::BIGINT)
            + to_minutes(if(part['sign'] = '-', offset_minutes, -offset_minutes))
    END AS event_time
FROM upload_rows
