WITH podiums AS (
    SELECT state, list(vaccine ORDER BY count DESC, vaccine) AS vaccines, list(count ORDER BY count DESC) AS counts
    FROM {{ state_vaccine_ranks }}
    GROUP BY state
), dropped AS (
    SELECT upper(paciente_uf) AS state, count(*) FILTER (coalesce(vacina_nome, '') = '') AS unlabelled
    FROM dose_records
    GROUP BY 1
)
SELECT state, vaccines[1] AS leader, vaccines[2] AS runner_up, counts[1] - coalesce(counts[2], 0) AS margin,
       unlabelled, margin > unlabelled AS is_certain
FROM podiums JOIN dropped USING (state)
