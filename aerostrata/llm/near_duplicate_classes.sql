-- Documents link when they share 80 % of their five-word shingles; a class is what links connect.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT ours.doc_id AS a, theirs.doc_id AS b, count(*) AS overlap
    FROM shingles ours JOIN shingles theirs USING (shingle)
    WHERE ours.doc_id <> theirs.doc_id
    GROUP BY a, b
), links AS (
    SELECT a, b
    FROM shared JOIN sizes ours ON ours.doc_id = a JOIN sizes theirs ON theirs.doc_id = b
    WHERE 100 * overlap >= 80 * (ours.n_shingles + theirs.n_shingles - overlap)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT a, other FROM links JOIN reached ON b = doc_id WHERE other < a
)
SELECT doc_id, n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
