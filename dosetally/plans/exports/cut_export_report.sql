WITH lines AS (
    SELECT *, NOT is_header AND NOT is_blank AS is_record FROM {{ split_lines }}
), headers AS (
    SELECT file_name, len(fields) AS width,
           coalesce(list_position([contains(lower(name), 'uf') FOR name IN fields], true), 1) AS state_at,
           coalesce(list_position([contains(lower(name), 'vacina_nome') FOR name IN fields], true), 1) AS vaccine_at
    FROM lines
    WHERE is_header
)
SELECT file_name,
       CAST(sum(strlen(line_text) + 1) - 1 AS BIGINT) AS size_bytes,
       count(*) FILTER (is_record) AS records,
       count(*) FILTER (is_record AND len(fields) < greatest(state_at, vaccine_at)) AS too_short,
       count(*) FILTER (is_record AND fields[state_at] <> '' AND fields[vaccine_at] <> '') AS usable,
       coalesce(arg_max(open_quote OR len(fields) < width, line_no) FILTER (is_record), false) AS ends_cut
FROM lines JOIN headers USING (file_name)
GROUP BY file_name
