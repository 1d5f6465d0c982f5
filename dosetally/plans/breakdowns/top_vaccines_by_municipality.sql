WITH ranking AS (
    SELECT paciente_municipio_codigo AS municipality_code, vaccine, count(*) AS count,
           CAST(rank() OVER (PARTITION BY paciente_municipio_codigo ORDER BY count(*) DESC) AS INTEGER) AS rank
    FROM {{ parsed_doses }}
    WHERE paciente_municipio_codigo <> '' AND vacina_nome <> ''
    GROUP BY paciente_municipio_codigo, vaccine
    QUALIFY rank <= 3
)
SELECT municipality_code, municipality_name, state, region, vaccine, count, rank
FROM ranking
LEFT JOIN municipalities USING (municipality_code)
LEFT JOIN state_regions USING (state)
