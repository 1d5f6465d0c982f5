WITH counts AS (
    SELECT state, CAST(date_trunc('month', day) AS DATE) AS month, vaccine, count(*) AS count
    FROM {{ parsed_doses }}
    WHERE usable AND day IS NOT NULL
    GROUP BY 1, 2, 3
), leaders AS (
    SELECT *, 100 * count / sum(count) OVER (PARTITION BY state, month) AS share_pct
    FROM counts
    QUALIFY row_number() OVER (PARTITION BY state, month ORDER BY count DESC, vaccine) = 1
)
SELECT *, lag(vaccine) OVER (PARTITION BY state ORDER BY month) AS previous_vaccine,
       coalesce(previous_vaccine <> vaccine, false) AS changed
FROM leaders
