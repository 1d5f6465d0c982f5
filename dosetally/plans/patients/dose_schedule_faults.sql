WITH named AS (
    SELECT paciente_id, day, seq, upper(coalesce(local_uf, '')) AS facility_state,
           CASE regexp_replace(vacina_dose, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
               WHEN '1ª Dose' THEN 1 WHEN 'Dose Única' THEN 1 WHEN '2ª Dose' THEN 2
               WHEN 'Reforço' THEN 3 WHEN '2º Reforço' THEN 4 WHEN '3º Reforço' THEN 5 END AS step
    FROM {{ dated_doses }}
), visits AS (
    SELECT * FROM named WHERE step IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY paciente_id, day)
), compared AS (
    SELECT facility_state AS state, step - lag(step) OVER history AS advance, day - lag(day) OVER history AS gap
    FROM visits
    WINDOW history AS (PARTITION BY paciente_id ORDER BY day)
)
SELECT state, count(*) AS return_visits,
       count(*) FILTER (advance = 0) AS repeated,
       count(*) FILTER (advance < 0) AS backwards,
       count(*) FILTER (advance > 1) AS skipped,
       count(*) FILTER (gap < 14) AS too_soon,
       100 * count(*) FILTER (advance <> 1 OR gap < 14) / count(*) AS faulty_pct
FROM compared
WHERE gap IS NOT NULL
GROUP BY state
