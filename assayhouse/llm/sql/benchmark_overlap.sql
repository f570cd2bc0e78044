-- Each document's words inside ten-word windows of the benchmark, and the items that they match.
WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
windows AS (
    SELECT item_id, size, unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)])
        AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM split WHERE item_id IS NOT NULL)
    WHERE size > 0
),
passages AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - size + 2)) AS place,
        unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM split)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM passages JOIN windows USING (passage)
)
SELECT
    doc_id,
    len(any_value(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
