WITH flows AS (
    SELECT home.state AS home_state, facility.state AS facility_state,
           home.region = facility.region AS same_region, count(*) AS doses
    FROM dose_records
    JOIN state_regions AS home ON home.state = upper(paciente_uf)
    JOIN state_regions AS facility ON facility.state = upper(local_uf)
    GROUP BY 1, 2, 3
)
SELECT flows.home_state, flows.facility_state, flows.doses,
       100 * flows.doses / sum(flows.doses) OVER (PARTITION BY flows.home_state) AS home_pct,
       flows.doses - coalesce(back.doses, 0) AS net_doses,
       flows.same_region
FROM flows
LEFT JOIN flows AS back ON back.home_state = flows.facility_state AND back.facility_state = flows.home_state
