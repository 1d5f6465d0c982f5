WITH counts AS (
    SELECT upper(trim(paciente_uf, '"')) AS state, label_delimited AS vaccine, count(*) AS count, min(seq) AS first_seq
    FROM dose_records JOIN {{ vaccine_label_map }} ON raw_label = vacina_nome
    WHERE trim(paciente_uf, '"') <> '' AND trim(vacina_nome, '"') <> ''
    GROUP BY 1, 2
)
SELECT state, CAST(sum(count) AS BIGINT) AS doses,
       list(struct_pack(vaccine, count) ORDER BY count DESC, first_seq) AS vaccines
FROM counts
GROUP BY state
