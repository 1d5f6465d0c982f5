WITH compared AS (
    SELECT *, median(total_s) OVER (PARTITION BY engine, machine, size_class) AS typical_s FROM {{ measured_entries }}
)
SELECT run_id, engine, total_s, typical_s, total_s / typical_s AS ratio,
       CASE WHEN read_s >= greatest(transform_s, aggregate_s) THEN 'read'
            WHEN transform_s >= aggregate_s THEN 'transform'
            ELSE 'aggregate' END AS longest_stage
FROM compared
QUALIFY row_number() OVER (PARTITION BY engine ORDER BY ratio DESC, run_id) <= 20
