-- The names of the export columns, in order.
SELECT list(column_name) AS names FROM (DESCRIBE SELECT * EXCLUDE (seq, received_at) FROM dose_records)
