WITH delays AS (
    SELECT local_municipio_codigo AS municipality_code, CAST(arrival_day - day AS INTEGER) AS delay
    FROM {{ parsed_doses }}
    WHERE local_municipio_codigo <> '' AND day IS NOT NULL
), grouped AS (
    SELECT municipality_code, count(*) FILTER (delay >= 0) AS records, count(*) FILTER (delay < 0) AS future_records,
           count(*) FILTER (delay > 7) AS late_records, list(delay ORDER BY delay) FILTER (delay >= 0) AS sorted_delays
    FROM delays
    GROUP BY municipality_code
)
SELECT * EXCLUDE (sorted_delays),
       sorted_delays[(records + 1) // 2] AS median_days,
       sorted_delays[(9 * records + 9) // 10] AS p90_days,
       sorted_delays[-1] AS max_days
FROM grouped
