SELECT paciente_id, count(*) AS estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_records
FROM dose_records
WHERE paciente_id <> ''
GROUP BY paciente_id
QUALIFY estimate * 2000 >= total_records
