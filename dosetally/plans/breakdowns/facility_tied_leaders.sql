WITH leaders AS (
    SELECT local_codigo AS facility, vaccine, count(*) AS count,
           CAST(sum(count(*)) OVER (PARTITION BY local_codigo) AS BIGINT) AS facility_doses
    FROM {{ parsed_doses }}
    WHERE local_codigo <> '' AND vacina_nome <> ''
    GROUP BY local_codigo, vaccine
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY local_codigo)
)
SELECT facility, vaccine, count, CAST(count(*) OVER (PARTITION BY facility) AS INTEGER) AS tied, facility_doses,
       row_number() OVER (PARTITION BY facility ORDER BY vaccine) = 1 AS chosen
FROM leaders
