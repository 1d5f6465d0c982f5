-- The raw state and vaccine label of every export record, which may span lines.
SELECT file_name, record_no,
       fields[(SELECT state_at FROM {{ bound_positions }})] AS raw_state,
       fields[(SELECT vaccine_at FROM {{ bound_positions }})] AS raw_label
FROM {{ quoted_records }}
WHERE record_no > 0
