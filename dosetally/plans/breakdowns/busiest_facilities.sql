WITH names AS (
    SELECT upper(local_uf) AS state, local_codigo AS facility, local_nome, count(*) AS count
    FROM dose_records
    WHERE local_uf <> '' AND local_codigo <> ''
    GROUP BY 1, 2, 3
), facilities AS (
    SELECT state, facility,
           first(local_nome ORDER BY count DESC, local_nome) FILTER (local_nome <> '') AS facility_name,
           CAST(sum(count) AS BIGINT) AS doses
    FROM names
    GROUP BY state, facility
)
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY doses DESC, facility) AS INTEGER) AS position,
       facility, facility_name, doses, rank() OVER (ORDER BY doses DESC) AS national_rank
FROM facilities
QUALIFY position <= 20
