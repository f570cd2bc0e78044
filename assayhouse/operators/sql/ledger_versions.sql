SELECT
    transaction_id,
    (count(*) FILTER (change_kind != 'D') OVER log)::INTEGER AS version_number,
    account_id, amount, transaction_type, timestamp,
    committed_at AS valid_from,
    lead(committed_at) OVER log AS valid_to,
    coalesce(lead(change_kind) OVER log = 'D', false) AS ended_by_delete
FROM ${ledger_log}
WINDOW log AS (PARTITION BY transaction_id ORDER BY change_id)
QUALIFY change_kind != 'D'
