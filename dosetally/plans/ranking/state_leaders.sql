WITH leaders AS (
    SELECT state, vaccine, count(*) AS count
    FROM {{ parsed_doses }}
    WHERE usable
    GROUP BY state, vaccine
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, vaccine) = 1
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, state) AS INTEGER) AS position,
       state, vaccine, count, region,
       state || ' — ' || vaccine AS label,
       CASE region WHEN 'Sudeste' THEN '#0891B2' WHEN 'Nordeste' THEN '#10B981' WHEN 'Sul' THEN '#8B5CF6'
                   WHEN 'Norte' THEN '#F59E0B' WHEN 'Centro-Oeste' THEN '#EC4899' ELSE '#94A3B8' END AS color
FROM leaders LEFT JOIN state_regions USING (state)
ORDER BY position
LIMIT 20
