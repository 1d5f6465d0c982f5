WITH counts AS (
    SELECT CAST(date_trunc('week', arrival_day) AS DATE) AS week_start, region, vaccine, count(*) AS records
    FROM {{ parsed_doses }} JOIN state_regions USING (state)
    WHERE usable
    GROUP BY 1, 2, 3
)
SELECT week_start, region, CAST(sum(records) AS BIGINT) AS doses,
       first(vaccine ORDER BY records DESC, vaccine) AS vaccine, max(records) AS count,
       100 * sum(records) / sum(sum(records)) OVER (PARTITION BY week_start) AS region_pct
FROM counts
GROUP BY week_start, region
