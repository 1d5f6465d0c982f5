WITH doses AS (
    SELECT upper(paciente_uf) AS state,
           regexp_replace(regexp_extract(upper(vacina_nome), '^(?:COVID-19[\t-\r ]+)?([^-]+)', 1),
                          '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS label
    FROM dose_records
    WHERE paciente_uf <> ''
)
SELECT state, canonical AS vaccine, count(*) AS count, count(*) FILTER (label <> canonical) AS respelled,
       CAST(rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM doses JOIN {{ label_spelling_groups }} USING (label)
GROUP BY state, canonical
QUALIFY rank <= 3
