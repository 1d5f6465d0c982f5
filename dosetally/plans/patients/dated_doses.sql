-- The records with a patient id and a real dose date.
SELECT * FROM {{ parsed_doses }} WHERE paciente_id <> '' AND day IS NOT NULL
