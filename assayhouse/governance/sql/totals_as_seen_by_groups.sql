WITH rights AS (
    SELECT
        reader_group,
        last(decision ORDER BY decided_at, grant_id) FILTER (policy_tag = 'Sensitive')
            IS NOT DISTINCT FROM 'GRANT' AS may_unmask
    FROM access_grants
    GROUP BY reader_group
),
seen AS (
    SELECT *, true AS may_unmask FROM ${silver}
    UNION ALL
    SELECT *, false FROM ${masked_silver}
)
SELECT reader_group, account_id, may_unmask, count(*) AS total_transactions,
    sum(amount) AS total_amount
FROM rights JOIN seen USING (may_unmask)
GROUP BY ALL
