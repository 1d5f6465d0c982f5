SELECT state, vaccine, count(*) AS count,
       CAST(rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM {{ line_doses }}
GROUP BY state, vaccine
QUALIFY rank <= 3
ORDER BY state, rank, vaccine
