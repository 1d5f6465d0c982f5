WITH histories AS (
    SELECT first(state ORDER BY day) AS first_state, list(day ORDER BY day) AS dose_days
    FROM {{ visits }}
    GROUP BY paciente_id
)
SELECT coalesce(state, 'unknown') AS state,
       CAST(date_trunc('month', dose_days[1]) AS DATE) AS cohort_month,
       count(*) AS patients,
       count(*) FILTER (dose_days[2] - dose_days[1] <= 90) AS within_90,
       count(*) FILTER (dose_days[2] - dose_days[1] <= 180) AS within_180,
       count(dose_days[2]) AS returned,
       100 * returned / patients AS returned_pct
FROM histories LEFT JOIN state_regions ON state = first_state
GROUP BY 1, 2
