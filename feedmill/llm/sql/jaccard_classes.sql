WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT
        doc_id,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
    FROM placed
    QUALIFY place <= greatest(total - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one
    JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT
    doc_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    min(origin) AS class_id,
    doc_id = min(origin) AS kept
FROM reached
GROUP BY doc_id
