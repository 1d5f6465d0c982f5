SELECT state, vaccine, count(*) AS count,
       CAST(rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS INTEGER) AS rank,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_pct,
       100 * count(*) / sum(count(*)) OVER () AS total_pct
FROM {{ parsed_doses }}
WHERE usable
GROUP BY state, vaccine
