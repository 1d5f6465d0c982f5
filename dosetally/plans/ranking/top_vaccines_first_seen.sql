WITH unquoted AS (
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS place,
           trim(raw_state, '"') AS state, trim(raw_label, '"') AS label
    FROM {{ record_pairs }}
), doses AS (
    SELECT place, upper(state) AS state,
           regexp_replace(split_part(regexp_replace(label, '(?i)^COVID-19 ', ''), ' - ', 1),
                          '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS vaccine
    FROM unquoted
    WHERE state <> '' AND label <> ''
)
SELECT state, vaccine, count(*) AS count
FROM doses
GROUP BY state, vaccine
QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, min(place)) <= 3
ORDER BY state, count DESC, min(place)
