WITH searches AS (
    SELECT file_name, position, trim(column_name, '"') AS name,
           unnest(['state', 'vaccine', 'facility_state']) AS role,
           unnest([contains(lower(column_name), 'uf'),
                   contains(lower(column_name), 'vacina_nome'),
                   contains(lower(column_name), 'local') AND contains(lower(column_name), 'uf')]) AS hit
    FROM {{ export_headers }}
)
SELECT file_name, role,
       first(position ORDER BY hit DESC, position) AS position,
       first(name ORDER BY hit DESC, position) AS column_name,
       CAST(count(*) FILTER (hit) AS INTEGER) AS matches,
       NOT bool_or(hit) AS fallback
FROM searches
GROUP BY file_name, role
