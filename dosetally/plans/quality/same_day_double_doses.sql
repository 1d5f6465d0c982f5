SELECT paciente_id, day,
       count(DISTINCT document_id) AS documents,
       count(DISTINCT nullif(local_codigo, '')) AS facilities,
       list_sort(list_distinct(list(nullif(vacina_codigo, '')))) AS vaccine_codes
FROM {{ dated_doses }}
WHERE document_id <> ''
GROUP BY paciente_id, day
HAVING documents > 1
