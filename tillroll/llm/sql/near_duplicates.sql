WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
overlap AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM overlap JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
