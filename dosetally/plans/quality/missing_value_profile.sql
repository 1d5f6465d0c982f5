WITH cells AS (
    SELECT column_name, value
    FROM dose_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq, received_at))))
), counts AS (
    SELECT column_name,
           count(*) AS total,
           count(*) FILTER (value IS NULL) AS "nulls",
           count(*) FILTER (value = '') AS empties,
           count(*) FILTER (regexp_full_match(value, '"+')) AS only_quotes,
           count(*) FILTER (regexp_full_match(value, '[\t-\r\x1c-\x1f\x85\pZ]+')) AS only_space,
           count(*) FILTER (list_contains({{ missing_markers }}, value)) AS markers,
           count(DISTINCT value) AS distinct_values,
           CAST(max(length(value)) AS INTEGER) AS max_length
    FROM cells
    GROUP BY column_name
)
SELECT column_name, "nulls", empties, only_quotes, only_space, markers,
       total - "nulls" - empties - only_quotes - only_space - markers AS filled, distinct_values, max_length
FROM counts
