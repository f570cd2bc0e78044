SELECT * REPLACE (
    CASE WHEN length(account_id) <= 2
        THEN repeat('X', length(account_id))
        ELSE lpad(right(account_id, 2), length(account_id)::INTEGER, 'X')
    END AS account_id
)
FROM ${silver}
