WITH doses AS (
    SELECT state, vaccine,
           regexp_replace(vacina_dose, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS dose
    FROM {{ parsed_doses }}
    WHERE usable
)
SELECT state, vaccine,
       count(*) FILTER (dose = '1ª Dose') AS first_doses,
       count(*) FILTER (dose = '2ª Dose') AS second_doses,
       count(*) FILTER (dose = 'Dose Única') AS single_doses,
       count(*) FILTER (ends_with(dose, 'Reforço')) AS boosters,
       count(*) - first_doses - second_doses - single_doses - boosters AS other_doses,
       count(*) AS total
FROM doses
GROUP BY state, vaccine
