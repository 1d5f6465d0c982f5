-- The words of each document that lie in a ten-word window of a benchmark item, or in the whole of a shorter one.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), starts AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), windows AS (
    SELECT CAST(id AS VARCHAR) AS item_id, ahead FROM starts WHERE is_item AND (len(ahead) = 10 OR place = 1)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT row_no, place, width, ahead[:width] AS ahead
          FROM starts, (SELECT DISTINCT len(ahead) AS width FROM windows)
          WHERE NOT is_item AND len(ahead) >= width)
    JOIN windows USING (ahead)
), totals AS (
    SELECT row_no, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
WHERE NOT is_item
