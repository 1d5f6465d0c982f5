SELECT state, vaccine, count(*) AS count
FROM {{ current_versions }}
WHERE usable
GROUP BY state, vaccine
