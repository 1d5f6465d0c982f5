WITH doses AS (
    SELECT upper(paciente_uf) AS state, label_trimmed AS vaccine
    FROM dose_records JOIN {{ vaccine_label_map }} ON raw_label = vacina_nome
    WHERE paciente_uf <> '' AND label_trimmed IS NOT NULL
      AND NOT list_has_any([paciente_uf, vacina_nome], {{ missing_markers }})
)
SELECT state, vaccine, count(*) AS count
FROM doses
GROUP BY state, vaccine
QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, vaccine) <= 3
ORDER BY state, count DESC, vaccine
