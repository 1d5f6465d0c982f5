WITH located AS (
    SELECT coalesce(given.state, by_home.state, by_facility.state) AS state, vaccine,
           given.state IS NULL AS was_repaired
    FROM {{ parsed_doses }}
    LEFT JOIN state_regions AS given ON given.state = upper(trim(paciente_uf, ' "'))
    LEFT JOIN municipalities ON municipality_code = paciente_municipio_codigo
    LEFT JOIN state_regions AS by_home ON by_home.state = municipalities.state
    LEFT JOIN state_regions AS by_facility ON by_facility.state = upper(trim(local_uf, ' "'))
    WHERE vacina_nome <> ''
)
SELECT state, vaccine, count(*) AS count, count(*) FILTER (was_repaired) AS repaired,
       CAST(rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM located
WHERE state IS NOT NULL
GROUP BY state, vaccine
QUALIFY rank <= 3
