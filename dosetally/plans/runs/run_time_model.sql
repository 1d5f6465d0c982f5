WITH points AS (
    SELECT engine, input_bytes / 1073741824 AS gib, stage, stage_s
    FROM {{ measured_entries }} JOIN {{ stage_seconds }} USING (run_id, engine)
)
SELECT engine, stage, count(*) AS runs,
       CASE WHEN count(DISTINCT gib) > 1 THEN regr_intercept(stage_s, gib) END AS fixed_s,
       CASE WHEN count(DISTINCT gib) > 1 THEN regr_slope(stage_s, gib) END AS s_per_gib,
       fixed_s + 10 * s_per_gib AS predicted_10_gib_s,
       CASE WHEN count(DISTINCT gib) > 1 AND count(DISTINCT stage_s) > 1 THEN regr_r2(stage_s, gib) END AS r2
FROM points
GROUP BY engine, stage
