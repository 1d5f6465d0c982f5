-- One row per run, engine and stage. A stage that did not finish counts as 0.
WITH entries AS (
    SELECT DISTINCT run_id, engine, engine_no,
           [CASE WHEN isfinite(s) THEN s ELSE 0 END FOR s IN [read_s, transform_s, aggregate_s]] AS times
    FROM run_timings
)
SELECT run_id, engine, engine_no,
       unnest(['read', 'transform', 'aggregate', 'total']) AS stage,
       unnest(list_append(times, times[1] + times[2] + times[3])) AS stage_s
FROM entries
