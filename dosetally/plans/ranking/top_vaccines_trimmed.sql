WITH doses AS (
    SELECT upper(raw_state) AS state,
           regexp_replace(regexp_extract(raw_label, '^(?:COVID-19[\t-\r\x1c-\x1f\x85\pZ]+)?([^-]+)', 1),
                          '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS vaccine
    FROM {{ record_pairs }}
    WHERE raw_state <> '' AND regexp_matches(raw_label, '^[^-]')
      AND NOT list_has_any([raw_state, raw_label], {{ missing_markers }})
)
SELECT state, vaccine, count(*) AS count
FROM doses
GROUP BY state, vaccine
QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, vaccine) <= 3
ORDER BY state, count DESC, vaccine
