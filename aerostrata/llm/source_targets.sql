-- The words that the training mix wants from each document's source. Sources fill up in the order
-- of cap over weight, and the water level is the highest that clamping the first few can give.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 2 * source_size::DOUBLE AS cap,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - sum(cap) OVER filling + cap)
        / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources
    WINDOW filling AS (ORDER BY cap / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(cap, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
