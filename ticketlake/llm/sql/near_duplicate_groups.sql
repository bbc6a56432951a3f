WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
runs AS (
    SELECT doc_id, size, place, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own) AS shingle
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
shingles AS (SELECT DISTINCT doc_id, shingle FROM runs WHERE place <= greatest(size - 3, 1)),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT pair.doc_id, partner
    FROM (
        SELECT a.doc_id, b.doc_id AS partner, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL
    ) pair
    JOIN sizes a ON a.doc_id = pair.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION
    SELECT partner, root FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles, min(root) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
