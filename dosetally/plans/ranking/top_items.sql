SELECT state, vaccine, count, rank
FROM {{ state_vaccine_ranks }}
WHERE rank <= 3
ORDER BY state, rank, vaccine
