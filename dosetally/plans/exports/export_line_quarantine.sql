WITH lines AS {{ split_lines }}, headers AS (
    SELECT file_name, text AS header, len(fields) AS width FROM lines WHERE is_header
)
SELECT file_name, line_no,
       CASE WHEN is_blank THEN 'blank'
            WHEN text = header THEN 'repeated_header'
            WHEN open_quote THEN 'open_quote'
            WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields' END AS reason,
       CAST(CASE WHEN is_blank THEN 0 ELSE len(fields) END AS INTEGER) AS field_count,
       line_text
FROM lines JOIN headers USING (file_name)
WHERE NOT is_header AND reason IS NOT NULL
