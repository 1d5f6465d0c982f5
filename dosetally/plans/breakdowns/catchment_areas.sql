WITH RECURSIVE destinations AS (
    SELECT paciente_municipio_codigo AS municipality_code, local_municipio_codigo AS destination
    FROM dose_records
    WHERE paciente_municipio_codigo <> local_municipio_codigo
      AND paciente_municipio_codigo IN (SELECT municipality_code FROM municipalities)
      AND local_municipio_codigo IN (SELECT municipality_code FROM municipalities)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY paciente_municipio_codigo
                               ORDER BY count(*) DESC, local_municipio_codigo) = 1
), links(one, other) AS (
    SELECT municipality_code, destination FROM destinations
    UNION SELECT destination, municipality_code FROM destinations
), reach(municipality_code, member) AS (
    SELECT municipality_code, municipality_code FROM municipalities
    UNION SELECT municipality_code, other FROM reach JOIN links ON member = one
)
SELECT reach.municipality_code, destination, min(member) AS area, count(*) AS area_size,
       CAST(sum(coalesce(population, 0)) AS BIGINT) AS area_population
FROM reach
JOIN municipalities ON municipalities.municipality_code = member
LEFT JOIN destinations ON destinations.municipality_code = reach.municipality_code
GROUP BY 1, 2
