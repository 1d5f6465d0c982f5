WITH arrivals AS (
    SELECT local_municipio_codigo AS municipality_code, received_at,
           received_at > lag(received_at) OVER (PARTITION BY local_municipio_codigo ORDER BY received_at)
                         + INTERVAL 30 MINUTES AS after_silence
    FROM {{ parsed_doses }}
    WHERE local_municipio_codigo <> ''
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY municipality_code ORDER BY received_at) AS session_no
    FROM arrivals
)
SELECT municipality_code, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS records
FROM numbered
GROUP BY municipality_code, session_no
