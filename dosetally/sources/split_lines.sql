-- Every export line split into fields on its own, where doubled quotes mean one.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM export_lines
), texts AS (
    SELECT *, CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS text
    FROM marked
), split AS (
    SELECT *, regexp_extract_all(';' || text, ';(?:"(?:[^"]|"")*"?)?[^;]*') AS raw FROM texts
)
SELECT file_name, line_no, line_text, text, is_header,
       regexp_full_match(text, ' *') AS is_blank,
       regexp_full_match(raw[-1], ';"(?:[^"]|"")*') AS open_quote,
       [CASE WHEN starts_with(field, ';"')
             THEN replace(regexp_extract(field, '^;"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_replace(field, '^;"(?:[^"]|"")*"?', '')
             ELSE substr(field, 2) END FOR field IN raw] AS fields
FROM split
