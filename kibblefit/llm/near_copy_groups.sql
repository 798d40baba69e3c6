WITH RECURSIVE worded AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT
        row_no,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (row_no) GROUP BY ALL
), shared AS (
    SELECT one.row_no, other.row_no AS partner, count(*) AS n_shared
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.row_no <> other.row_no
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.row_no, partner
    FROM shared JOIN sets one ON one.row_no = shared.row_no JOIN sets other ON other.row_no = partner
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
), reached AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (row_no)
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(reached.doc_id) FROM reached WHERE reached.row_no = sets.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE links.row_no = sets.row_no) AS n_links
FROM sets
