-- Every dose record with the values that most jobs derive from it.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       upper(paciente_uf) AS state,
       regexp_extract(vacina_nome, '^(?:COVID-19[\t-\r ]+)?([^-]+)', 1) AS vaccine,
       coalesce(paciente_uf <> '' AND vacina_nome <> '', false) AS usable,
       CASE WHEN regexp_full_match(vacina_data, '\d{4}-\d\d-\d\d') AND vacina_data >= '0001'
            THEN try_cast(vacina_data AS DATE) END AS day,
       CASE WHEN regexp_full_match(paciente_idade, '\d{1,3}') AND try_cast(paciente_idade AS INTEGER) <= 120
            THEN try_cast(paciente_idade AS INTEGER) END AS age,
       CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS arrival_day
FROM dose_records
