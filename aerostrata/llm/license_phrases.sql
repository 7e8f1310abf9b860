-- Where a document names one of the three common licences outright.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), phrases AS (
    SELECT doc_id, place - 1 AS start, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER in_text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER in_text = 'public'
            AND lead(word, 2) OVER in_text = 'license' THEN 'gpl'
    END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN phrases USING (doc_id)
GROUP BY doc_id, n_words
