-- The entries with a known input size and three finished stages.
SELECT DISTINCT run_id, engine, engine_no, machine, input_bytes, read_s, transform_s, aggregate_s,
       read_s + transform_s + aggregate_s AS total_s,
       CAST(length(bin(input_bytes)) - 1 AS INTEGER) AS size_class
FROM run_timings
WHERE input_bytes > 0 AND read_s > 0 AND transform_s > 0 AND aggregate_s > 0
  AND isfinite(read_s) AND isfinite(transform_s) AND isfinite(aggregate_s)
