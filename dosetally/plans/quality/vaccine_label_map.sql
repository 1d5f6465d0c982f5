WITH labels AS (
    SELECT vacina_nome AS raw_label, count(*) AS doses FROM dose_records WHERE vacina_nome IS NOT NULL GROUP BY 1
)
SELECT raw_label, doses,
       regexp_extract(raw_label, '^(?:COVID-19[\t-\r ]+)?([^-]+)', 1) AS label_default,
       regexp_replace(nullif(regexp_extract(raw_label, '^(?:COVID-19[\t-\r\x1c-\x1f\x85\pZ]+)?([^-]+)', 1), ''),
                      '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS label_trimmed,
       regexp_replace(split_part(regexp_replace(trim(raw_label, '"'), '(?i)^COVID-19 ', ''), ' - ', 1),
                      '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS label_delimited,
       coalesce(label_default = label_trimmed AND label_trimmed = label_delimited, false) AS agree
FROM labels
