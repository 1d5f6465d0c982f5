SELECT file_name, CAST(generate_subscripts(fields, 1) AS INTEGER) AS position, unnest(fields) AS column_name
FROM {{ split_lines }}
WHERE is_header
