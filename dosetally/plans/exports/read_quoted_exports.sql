SELECT file_name, record_no, line_count, fields
FROM {{ quoted_records }}
WHERE record_no > 0
