WITH deliveries AS (
    SELECT *, CASE WHEN document_id <> '' THEN 'document ' || document_id ELSE 'record ' || seq END AS dose,
           [document_id, paciente_id, paciente_idade, paciente_nascimento, paciente_sexo, paciente_raca_codigo,
            paciente_raca_nome, paciente_municipio_codigo, paciente_pais_codigo, paciente_municipio_nome,
            paciente_pais_nome, paciente_uf, paciente_cep, paciente_nacionalidade, local_codigo,
            local_razao_social, local_nome, local_municipio_codigo, local_municipio_nome, local_uf,
            vacina_grupo_codigo, vacina_grupo_nome, vacina_categoria_codigo, vacina_categoria_nome,
            vacina_lote, vacina_fabricante_nome, vacina_fabricante_ref, vacina_data, vacina_dose,
            vacina_codigo, vacina_nome, sistema_origem] AS fields
    FROM dose_records
), openings AS (
    SELECT *, lag(fields) OVER in_order AS previous, row_number() OVER in_order AS place,
           count(*) OVER (PARTITION BY dose) AS total,
           (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
            WHERE table_name = 'dose_records' AND column_name NOT IN ('seq', 'received_at')) AS names
    FROM deliveries
    WINDOW in_order AS (PARTITION BY dose ORDER BY received_at, seq)
    QUALIFY previous IS DISTINCT FROM fields
)
SELECT seq, document_id, CAST(row_number() OVER in_order AS INTEGER) AS version, paciente_uf, vacina_nome,
       CAST(received_at AS TIMESTAMP) AS valid_from, lead(CAST(received_at AS TIMESTAMP)) OVER in_order AS valid_to,
       coalesce(lead(place) OVER in_order, total + 1) - place AS deliveries,
       [names[i] FOR i IN range(1, 33) IF previous IS NOT NULL AND previous[i] IS DISTINCT FROM fields[i]] AS changed
FROM openings
WINDOW in_order AS (PARTITION BY dose ORDER BY place)
