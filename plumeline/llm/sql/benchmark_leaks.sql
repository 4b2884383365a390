WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
shingles AS (
    SELECT DISTINCT doc_id, item_id, shingle
    FROM (
        SELECT doc_id, item_id, unnest([
            concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
            FOR i IN generate_series(1, len(words) - 4)
        ]) AS shingle
        FROM worded
    )
),
items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS n_shingles
    FROM shingles
    WHERE item_id IS NOT NULL
)
SELECT doc_id, items.item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, n_shingles
HAVING 2 * count(*) >= n_shingles
