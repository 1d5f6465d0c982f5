SELECT coalesce(sistema_origem, '') AS source,
       count(*) AS records,
       count(*) FILTER (usable) AS kept_default,
       count(*) FILTER (usable AND NOT starts_with(vacina_nome, '-')
                        AND NOT list_has_any([paciente_uf, vacina_nome], {{ missing_markers }})) AS kept_trimmed,
       count(*) FILTER (regexp_matches(paciente_uf, '[^"]') AND regexp_matches(vacina_nome, '[^"]')) AS kept_first_seen
FROM {{ parsed_doses }}
GROUP BY 1
