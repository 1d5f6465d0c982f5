-- One record per patient and day.
SELECT *, coalesce(nullif(vacina_codigo, ''), '?') AS code
FROM {{ dated_doses }}
QUALIFY seq = max(seq) OVER (PARTITION BY paciente_id, day)
