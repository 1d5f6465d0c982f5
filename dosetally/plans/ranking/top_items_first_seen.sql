SELECT state, entry.vaccine, entry.count
FROM (SELECT state, unnest(vaccines) AS entry, generate_subscripts(vaccines, 1) AS place FROM {{ state_vaccine_lists }})
WHERE place <= 3
ORDER BY state, place
