WITH typed AS (
    SELECT seq, vacina_nome, arrival_day, age,
           CASE WHEN state IN (SELECT state FROM state_regions) THEN state END AS state,
           CASE WHEN regexp_full_match(paciente_nascimento, '\d{4}-\d\d-\d\d') AND paciente_nascimento > '1900-01-01'
                THEN try_cast(paciente_nascimento AS DATE) END AS birth_date,
           CASE WHEN day > DATE '1900-01-01' THEN day END AS dose_date
    FROM {{ parsed_doses }}
)
SELECT seq, state, age, birth_date, dose_date,
       [problem FOR problem IN [CASE WHEN state IS NULL THEN 'state' END,
                                CASE WHEN age IS NULL THEN 'age' END,
                                CASE WHEN birth_date IS NULL THEN 'birth_date' END,
                                CASE WHEN dose_date IS NULL THEN 'dose_date' END,
                                CASE WHEN coalesce(vacina_nome, '') = '' THEN 'vaccine' END,
                                CASE WHEN dose_date > arrival_day THEN 'future_dose' END]
        IF problem IS NOT NULL] AS problems,
       len(problems) = 0 AS valid
FROM typed
