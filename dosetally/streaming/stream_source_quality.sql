WITH placed AS (
    SELECT coalesce(sistema_origem, '') AS source, usable,
           time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{ parsed_doses }}
)
SELECT source, window_start, count(*) AS records, count(*) FILTER (NOT usable) AS dropped,
       100 * dropped / records AS dropped_pct
FROM placed
GROUP BY source, window_start
