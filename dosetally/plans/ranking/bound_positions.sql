-- Where the first export's header has the state and the vaccine.
SELECT coalesce(list_position([contains(lower(name), 'uf') FOR name IN fields], true), 1) AS state_at,
       coalesce(list_position([contains(lower(name), 'vacina_nome') FOR name IN fields], true), 1) AS vaccine_at
FROM {{ split_lines }}
WHERE is_header AND file_name = (SELECT min(file_name) FROM export_lines)
