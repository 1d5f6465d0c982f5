SELECT run_id, stage,
       max(stage_s) FILTER (engine = 'Spark') AS spark_s,
       max(stage_s) FILTER (engine = 'Pandas') AS pandas_s,
       max(stage_s) FILTER (engine = 'Python puro') AS python_s,
       first(engine ORDER BY stage_s, engine_no, engine) AS winner,
       min(stage_s) AS winner_s
FROM {{ stage_seconds }}
GROUP BY run_id, stage
