SELECT seq, state, vaccine, received_at,
       row_number() OVER (ORDER BY state, vaccine, received_at DESC, seq) AS position,
       row_number() OVER (PARTITION BY state ORDER BY vaccine, received_at DESC, seq) AS state_position
FROM {{ parsed_doses }}
WHERE usable
