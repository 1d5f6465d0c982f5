WITH days AS (
    SELECT state, day, count(*) AS doses
    FROM {{ parsed_doses }}
    WHERE state <> '' AND day IS NOT NULL
    GROUP BY state, day
)
SELECT state, day, doses,
       sum(doses) OVER (PARTITION BY state ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7d,
       CAST(sum(doses) OVER (PARTITION BY state ORDER BY day) AS BIGINT) AS cumulative
FROM days
