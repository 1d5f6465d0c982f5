-- Each document's size, with its source's size and target. Sources weigh 5, 2, 1 in turn and share all words,
-- up to three times their own. With the sources ordered by when they run out, the words per unit of weight
-- are the most that any split into exhausted and open sources asks of the open ones.
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER exhausted, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER exhausted, 0)) AS level
    FROM sources
    WINDOW exhausted AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
