-- The state and vaccine of every usable export line, under the default rules.
-- A quoted field runs through the next run of quotes. If text follows that run, the field stays as it is written.
WITH lines AS (
    SELECT file_name, regexp_extract_all(';' || line_text, ';(?:"(?:[^"\\]|\\.?)*"*)?[^;]*') AS raw
    FROM export_lines
    WHERE regexp_matches(line_text, '[^\x00-\x20]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
), pairs AS (
    SELECT file_name,
           [CASE WHEN field <> ';"' AND regexp_full_match(field, ';"(?:[^"\\]|\\.)*(?:"+[\x00-\x20]*)?')
                 THEN regexp_replace(regexp_extract(field, '^;"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
                      || regexp_extract(field, '^;"(?:[^"\\]|\\.)*"("*)', 1)
                 ELSE substr(field, 2) END FOR field IN [raw[state_at], raw[vaccine_at]]] AS pair
    FROM (SELECT *,
                 (SELECT state_at FROM {{ bound_positions }}) AS state_at,
                 (SELECT vaccine_at FROM {{ bound_positions }}) AS vaccine_at
          FROM lines)
)
SELECT file_name, upper(pair[1]) AS state, regexp_extract(pair[2], '^(?:COVID-19[\t-\r ]+)?([^-]+)', 1) AS vaccine
FROM pairs
WHERE pair[1] <> '' AND pair[2] <> ''
