SELECT paciente_id, count(*) AS dose_days, min(day) AS first_day, max(day) AS last_day,
       first(vacina_codigo ORDER BY day DESC) AS last_code
FROM {{ visits }}
GROUP BY paciente_id
