-- The records of every export read as one text. The header is record 0.
WITH files AS (
    SELECT file_name,
           regexp_replace(string_agg(line_text, chr(10) ORDER BY line_no), '^\x{FEFF}', '') AS content
    FROM export_lines
    GROUP BY file_name
), lists AS (
    SELECT file_name,
           regexp_extract_all(chr(10) || content,
                              '\n(?:"(?:[^"]|"")*"?)?[^;\n]*(?:;(?:"(?:[^"]|"")*"?)?[^;\n]*)*') AS texts
    FROM files
), records AS (
    SELECT file_name, substr(unnest(texts), 2) AS text, generate_subscripts(texts, 1) AS place FROM lists
)
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY place) - 1 AS record_no,
       CAST(len(string_split(text, chr(10))) AS INTEGER) AS line_count,
       [CASE WHEN starts_with(field, ';"')
             THEN replace(regexp_extract(field, '^;"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_replace(field, '^;"(?:[^"]|"")*"?', '')
             ELSE substr(field, 2) END
        FOR field IN regexp_extract_all(';' || text, ';(?:"(?:[^"]|"")*"?)?[^;]*')] AS fields
FROM records
WHERE text <> '' OR place = 1
