SELECT *
FROM ${ledger_log}
QUALIFY change_id = max(change_id) OVER (PARTITION BY transaction_id)
