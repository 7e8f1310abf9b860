-- How many secrets of each known shape a document holds.
WITH matched AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(
            whole,
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            2
        ) AS assigned,
        regexp_extract_all(whole, 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(whole, '[0-9a-f]+') AS hex_runs
    FROM documents
)
SELECT doc_id,
    len(list_filter(assigned, lambda it: length(it) >= 12)) AS n_assign,
    len(list_filter(access_keys, lambda it: length(it) >= 18)) AS n_access,
    len(list_filter(hex_runs, lambda it: length(it) >= 16)) AS n_hex
FROM matched
