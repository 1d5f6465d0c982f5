WITH lines AS (
    SELECT *, [lower(field) FOR field IN fields] = (SELECT names FROM {{ standard_columns }}) AS names_columns
    FROM {{ split_lines }}
), incoming AS (
    SELECT fields[1] AS id, [nullif(field, '') FOR field IN fields] AS record
    FROM lines
    WHERE file_name IN (SELECT file_name FROM lines WHERE is_header AND names_columns)
      AND len(fields) = 32 AND NOT open_quote AND NOT names_columns AND fields[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC) = 1
), target AS (
    SELECT document_id AS id, list_value(*COLUMNS(* EXCLUDE (seq, received_at))) AS fields
    FROM dose_records
    WHERE document_id <> ''
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY received_at DESC, seq DESC) = 1
), stored AS (
    SELECT id, [nullif(field, '') FOR field IN fields] AS record FROM target
), merged AS (
    SELECT coalesce(incoming.record, stored.record) AS v,
           CASE WHEN stored.id IS NULL THEN 'inserted'
                WHEN incoming.id IS NULL THEN 'kept'
                WHEN incoming.record IS NOT DISTINCT FROM stored.record THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM incoming FULL JOIN stored ON incoming.id = stored.id
)
SELECT v[1] AS document_id, v[2] AS paciente_id, v[3] AS paciente_idade, v[4] AS paciente_nascimento,
       v[5] AS paciente_sexo, v[6] AS paciente_raca_codigo, v[7] AS paciente_raca_nome,
       v[8] AS paciente_municipio_codigo, v[9] AS paciente_pais_codigo, v[10] AS paciente_municipio_nome,
       v[11] AS paciente_pais_nome, v[12] AS paciente_uf, v[13] AS paciente_cep, v[14] AS paciente_nacionalidade,
       v[15] AS local_codigo, v[16] AS local_razao_social, v[17] AS local_nome, v[18] AS local_municipio_codigo,
       v[19] AS local_municipio_nome, v[20] AS local_uf, v[21] AS vacina_grupo_codigo, v[22] AS vacina_grupo_nome,
       v[23] AS vacina_categoria_codigo, v[24] AS vacina_categoria_nome, v[25] AS vacina_lote,
       v[26] AS vacina_fabricante_nome, v[27] AS vacina_fabricante_ref, v[28] AS vacina_data, v[29] AS vacina_dose,
       v[30] AS vacina_codigo, v[31] AS vacina_nome, v[32] AS sistema_origem,
       action
FROM merged
