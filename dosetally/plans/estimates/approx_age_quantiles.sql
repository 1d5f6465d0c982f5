WITH grouped AS (
    SELECT state, vaccine, count(*) AS doses, list(age ORDER BY age) AS ages
    FROM {{ parsed_doses }}
    WHERE usable AND age IS NOT NULL
    GROUP BY state, vaccine
)
SELECT state, vaccine, doses,
       ages[(doses + 9) // 10] AS p10, ages[(doses + 1) // 2] AS p50, ages[(9 * doses + 9) // 10] AS p90
FROM grouped
