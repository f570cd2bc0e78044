-- Bronze's times with every other value drawn from hashes of the id, for seed 0.
WITH draws AS (
    SELECT
        md5('0:id:' || transaction_id) AS id,
        ('0x' || md5('0:account:' || transaction_id)[:12])::BIGINT AS account,
        ('0x' || md5('0:amount:' || transaction_id)[:12])::BIGINT AS cents,
        ('0x' || md5('0:type:' || transaction_id)[:12])::BIGINT AS kind,
        timestamp
    FROM ${bronze_rows}
)
SELECT
    concat_ws('-', id[1:8], id[9:12], '4' || id[14:16], '8' || id[18:20], id[21:])
        AS transaction_id,
    'ACC-' || (1000 + account % 9000) AS account_id,
    (1000 + cents % 499001) / 100 AS amount,
    ['DEPOSIT', 'WITHDRAWAL', 'PAYMENT', 'TRANSFER'][1 + kind % 4] AS transaction_type,
    timestamp
FROM draws
