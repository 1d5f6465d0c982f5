WITH headers AS (
    SELECT file_name, list(lower(column_name) ORDER BY position) AS names FROM {{ export_headers }} GROUP BY file_name
), compared AS (
    SELECT *, first(names) OVER (ORDER BY file_name) AS baseline FROM headers
)
SELECT file_name,
       CAST(len(names) AS INTEGER) AS column_count,
       CASE WHEN names = baseline THEN 'same'
            WHEN list_sort(names) = list_sort(baseline) THEN 'reordered'
            ELSE 'different' END AS status,
       list_sort(list_distinct([name FOR name IN baseline IF NOT list_contains(names, name)])) AS missing,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(baseline, name)])) AS extra,
       CAST(list_min([place FOR place IN generate_series(1, greatest(len(names), len(baseline)))
                      IF names[place] IS DISTINCT FROM baseline[place]]) AS INTEGER) AS first_mismatch
FROM compared
