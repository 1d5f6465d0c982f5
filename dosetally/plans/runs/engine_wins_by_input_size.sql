WITH races AS (
    SELECT *, total_s / min(total_s) OVER (PARTITION BY run_id) AS slowdown,
           row_number() OVER (PARTITION BY run_id ORDER BY total_s, engine_no, engine) AS place
    FROM {{ measured_entries }}
    QUALIFY count(*) OVER (PARTITION BY run_id) >= 2
)
SELECT size_class, engine, count(*) AS runs, count(*) FILTER (place = 1) AS wins,
       sum(input_bytes) / 1048576 / sum(total_s) AS mib_per_s, median(slowdown) AS median_slowdown
FROM races
GROUP BY size_class, engine
