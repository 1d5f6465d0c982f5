SELECT seq, state, vaccine, region
FROM {{ parsed_doses }} LEFT JOIN state_regions USING (state)
WHERE usable
