-- Every delivery, with its payload as `document` if that is exactly one strict JSON object.
-- DuckDB also takes NaN, infinities, trailing commas and repeated keys, so they are ruled out here.
WITH parsed AS (
    SELECT DISTINCT payload, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM topic_messages
),
repeating AS (
    SELECT payload
    FROM parsed, json_tree(document) AS node
    GROUP BY payload, node.parent, node.key
    HAVING count(*) > 1
),
strict AS (
    SELECT *
    FROM parsed ANTI JOIN repeating USING (payload)
    WHERE json_type(document) = 'OBJECT'
        AND NOT regexp_matches(
            regexp_replace(document, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        )
)
SELECT * FROM ${topic_deliveries} LEFT JOIN strict USING (payload)
