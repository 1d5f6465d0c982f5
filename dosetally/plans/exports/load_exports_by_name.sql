WITH everything AS {{ quoted_records }}, headers AS (
    SELECT file_name, fields AS header, (SELECT names FROM {{ standard_columns }}) AS standard
    FROM everything
    WHERE record_no = 0
), layouts AS (
    SELECT file_name, header, [list_position([lower(own) FOR own IN header], name) FOR name IN standard] AS places
    FROM headers
), records AS (
    SELECT file_name, [nullif(fields[place], '') FOR place IN places] AS v
    FROM everything JOIN layouts USING (file_name)
    WHERE fields <> header
)
SELECT file_name,
       v[1] AS document_id, v[2] AS paciente_id, v[3] AS paciente_idade, v[4] AS paciente_nascimento,
       v[5] AS paciente_sexo, v[6] AS paciente_raca_codigo, v[7] AS paciente_raca_nome,
       v[8] AS paciente_municipio_codigo, v[9] AS paciente_pais_codigo, v[10] AS paciente_municipio_nome,
       v[11] AS paciente_pais_nome, v[12] AS paciente_uf, v[13] AS paciente_cep, v[14] AS paciente_nacionalidade,
       v[15] AS local_codigo, v[16] AS local_razao_social, v[17] AS local_nome, v[18] AS local_municipio_codigo,
       v[19] AS local_municipio_nome, v[20] AS local_uf, v[21] AS vacina_grupo_codigo, v[22] AS vacina_grupo_nome,
       v[23] AS vacina_categoria_codigo, v[24] AS vacina_categoria_nome, v[25] AS vacina_lote,
       v[26] AS vacina_fabricante_nome, v[27] AS vacina_fabricante_ref, v[28] AS vacina_data, v[29] AS vacina_dose,
       v[30] AS vacina_codigo, v[31] AS vacina_nome, v[32] AS sistema_origem
FROM records
