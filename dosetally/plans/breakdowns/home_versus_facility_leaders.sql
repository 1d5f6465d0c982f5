WITH doses AS (
    SELECT state AS home, upper(local_uf) AS facility, vaccine FROM {{ parsed_doses }} WHERE vacina_nome <> ''
), homes AS (
    SELECT home AS state, vaccine AS home_vaccine, count(*) AS home_count
    FROM doses
    WHERE home <> ''
    GROUP BY home, vaccine
    QUALIFY row_number() OVER (PARTITION BY home ORDER BY count(*) DESC, vaccine) = 1
), facilities AS (
    SELECT facility AS state, vaccine AS facility_vaccine, count(*) AS facility_count
    FROM doses
    WHERE facility <> ''
    GROUP BY facility, vaccine
    QUALIFY row_number() OVER (PARTITION BY facility ORDER BY count(*) DESC, vaccine) = 1
)
SELECT *, coalesce(home_vaccine = facility_vaccine, false) AS same_leader
FROM homes FULL JOIN facilities USING (state)
