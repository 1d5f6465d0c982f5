WITH steps AS (
    SELECT code AS from_code, lead(code) OVER history AS to_code, CAST(lead(day) OVER history - day AS INTEGER) AS gap
    FROM {{ visits }}
    WINDOW history AS (PARTITION BY paciente_id ORDER BY day)
)
SELECT from_code, to_code, count(*) AS pairs, min(gap) AS min_days, max(gap) AS max_days,
       avg(gap) AS mean_days, median(gap) AS median_days
FROM steps
WHERE gap IS NOT NULL
GROUP BY from_code, to_code
