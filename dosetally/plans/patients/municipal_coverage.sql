WITH patients AS (
    SELECT first(paciente_municipio_codigo ORDER BY day DESC, seq DESC)
               FILTER (paciente_municipio_codigo IN (SELECT municipality_code FROM municipalities)) AS home,
           count(DISTINCT day) AS dose_days
    FROM {{ dated_doses }}
    GROUP BY paciente_id
)
SELECT municipality_code, state, count(home) AS patients, count(*) FILTER (dose_days >= 2) AS patients_two_doses,
       CASE WHEN population > 0 THEN 100 * count(home) / population END AS coverage_pct
FROM municipalities LEFT JOIN patients ON home = municipality_code
GROUP BY municipality_code, state, population
