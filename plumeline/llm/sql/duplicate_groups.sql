WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest([
            concat_ws(' ', words[i], words[i + 1], words[i + 2])
            FOR i IN generate_series(1, greatest(len(words) - 2, 1))
        ]) AS shingle
        FROM worded
        WHERE len(words) > 0
    )
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
