WITH counts AS (
    SELECT state, vaccine, count(*) FILTER (seq IN (SELECT seq FROM {{ current_versions }})) AS count,
           count(*) AS raw_count
    FROM {{ parsed_doses }}
    WHERE usable
    GROUP BY state, vaccine
)
SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY count DESC) AS INTEGER) AS rank
FROM counts
WHERE count > 0
QUALIFY rank <= 3
