WITH RECURSIVE ties AS (
    SELECT DISTINCT
        transaction_id AS one,
        min(transaction_id) OVER (PARTITION BY account_id, amount, transaction_type, timestamp)
            AS other
    FROM ${valid_transactions}
    QUALIFY one != other
),
links AS (
    SELECT one, other FROM ties UNION SELECT other, one FROM ties
),
reached (transaction_id, label) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, label FROM reached JOIN links ON one = transaction_id WHERE label < other
)
SELECT transaction_id, min(label) AS cluster_id,
    count(*) OVER (PARTITION BY min(label)) AS cluster_size
FROM reached
GROUP BY transaction_id
