SELECT DISTINCT * EXCLUDE (seq, received_at) FROM dose_records
