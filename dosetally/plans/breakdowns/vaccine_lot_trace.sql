SELECT coalesce(nullif(vacina_codigo, ''), '?') AS vaccine_code,
       trim(upper(vacina_lote), ' ') AS lot,
       count(*) AS doses,
       count(DISTINCT nullif(paciente_id, '')) AS patients,
       count(DISTINCT nullif(local_codigo, '')) AS facilities,
       list_sort(list_distinct(list(upper(nullif(local_uf, ''))))) AS states,
       min(day) AS first_day,
       max(day) AS last_day
FROM {{ parsed_doses }}
WHERE lot <> ''
GROUP BY 1, 2
