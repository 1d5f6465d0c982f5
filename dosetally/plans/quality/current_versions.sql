-- The last delivery of each dose.
SELECT *
FROM {{ parsed_doses }}
QUALIFY coalesce(document_id, '') = ''
     OR row_number() OVER (PARTITION BY document_id ORDER BY received_at DESC, seq DESC) = 1
