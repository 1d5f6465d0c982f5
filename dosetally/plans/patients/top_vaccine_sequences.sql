WITH histories AS (
    SELECT first(state ORDER BY day) AS state, string_agg(code, '>' ORDER BY day) AS history
    FROM {{ visits }}
    GROUP BY paciente_id
    HAVING count(*) >= 2
), counts AS (
    SELECT coalesce(region, 'unknown') AS region, history, count(*) AS patients
    FROM histories LEFT JOIN state_regions USING (state)
    GROUP BY 1, 2
)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY patients DESC, history) AS INTEGER) AS position,
       history, patients
FROM counts
QUALIFY position <= 3
