-- The true numbers that approx_patients_rollup estimates.
WITH located AS (
    SELECT coalesce(region, 'unknown') AS region, coalesce(state, 'unknown') AS state, paciente_id
    FROM dose_records LEFT JOIN state_regions ON state = upper(paciente_uf)
    WHERE paciente_id <> ''
)
SELECT ['state', 'region', 'total'][1 + grouping(state) + grouping(region)] AS level, region, state,
       count(*) AS doses, count(DISTINCT paciente_id) AS patients
FROM located
GROUP BY ROLLUP (region, state)
