-- The outcomes that no_return_risk_model learns from and is tested on.
WITH patients AS (
    SELECT paciente_id, first(seq ORDER BY day, seq) AS first_seq, list_sort(list(DISTINCT day)) AS dose_days
    FROM {{ dated_doses }}
    GROUP BY paciente_id
)
SELECT paciente_id, first_seq % 5 = 0 AS held_out,
       CASE WHEN dose_days[1] + 180 <= (SELECT max(arrival_day) FROM {{ parsed_doses }})
            THEN coalesce(dose_days[2] - dose_days[1] > 180, true) END AS no_return
FROM patients
