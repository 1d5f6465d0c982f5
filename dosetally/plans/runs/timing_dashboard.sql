SELECT engine, stage, count(*) AS runs, avg(stage_s) AS mean_s,
       printf('%.1fs', round(mean_s, 1)) AS label,
       CASE engine WHEN 'Spark' THEN '#0891B2' WHEN 'Pandas' THEN '#10B981' WHEN 'Python puro' THEN '#F59E0B'
                   ELSE '#94A3B8' END AS color
FROM {{ stage_seconds }}
GROUP BY engine, stage
