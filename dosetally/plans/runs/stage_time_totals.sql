WITH races AS (
    SELECT *
    FROM {{ stage_seconds }}
    WHERE engine IN ('Spark', 'Pandas', 'Python puro')
    QUALIFY count(*) OVER (PARTITION BY run_id, stage) = 3
), totals AS (
    SELECT stage, engine, sum(stage_s) AS total_s, min(engine_no) AS engine_no FROM races GROUP BY stage, engine
)
SELECT stage,
       max(total_s) FILTER (engine = 'Spark') AS spark_s,
       max(total_s) FILTER (engine = 'Pandas') AS pandas_s,
       max(total_s) FILTER (engine = 'Python puro') AS python_s,
       first(engine ORDER BY total_s, engine_no, engine) AS winner,
       min(total_s) AS winner_s
FROM totals
GROUP BY stage
