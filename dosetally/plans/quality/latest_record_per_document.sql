WITH forms AS (
    SELECT * EXCLUDE (seq, received_at), count(*) AS copies FROM dose_records WHERE document_id <> '' GROUP BY ALL
), history AS (
    SELECT document_id, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS versions FROM forms GROUP BY document_id
)
SELECT seq, document_id, paciente_uf, vacina_nome, vacina_data, received_at,
       coalesce(deliveries, 1) AS deliveries, coalesce(versions, 1) AS versions
FROM {{ current_versions }} LEFT JOIN history USING (document_id)
