WITH doses AS (
    SELECT coalesce(region, 'unknown') AS region, state, vaccine FROM {{ clean_doses_table }}
)
SELECT 'vaccine' AS level, region, state, vaccine, count(*) AS count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY region, state) AS parent_pct
FROM doses
GROUP BY region, state, vaccine
UNION ALL
SELECT 'state', region, state, NULL, count(*), 100 * count(*) / sum(count(*)) OVER (PARTITION BY region)
FROM doses
GROUP BY region, state
UNION ALL
SELECT 'region', region, NULL, NULL, count(*), 100 * count(*) / sum(count(*)) OVER () FROM doses GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), 100 FROM doses HAVING count(*) > 0
