WITH states AS (
    SELECT upper(coalesce(paciente_uf, '')) AS state, count(*) AS doses,
           100 * count(*) / (SELECT count(*) FROM dose_records) AS share_pct, min(seq) AS first_seq
    FROM dose_records
    GROUP BY 1
)
SELECT states.*, meant.state AS suggestion
FROM states LEFT JOIN state_regions AS meant ON trim(states.state, ' "') = meant.state
WHERE states.state NOT IN (SELECT state FROM state_regions)
