SELECT transaction_id, account_id, amount, transaction_type, timestamp, change_id
FROM ${latest_ledger_changes}
WHERE change_kind != 'D'
