WITH ranking AS (
    SELECT state, vaccine, region, count FROM {{ top_vaccines_by_state }} LEFT JOIN state_regions USING (state)
), leaders AS (
    SELECT * FROM ranking QUALIFY row_number() OVER (PARTITION BY state ORDER BY count DESC, vaccine) = 1
), regions AS (
    SELECT region, CAST(sum(count) AS BIGINT) AS count FROM leaders WHERE region IS NOT NULL GROUP BY region
)
SELECT 'ranking' AS panel, CAST(row_number() OVER (ORDER BY state, count DESC, vaccine) AS INTEGER) AS position,
       *, CAST(NULL AS DOUBLE) AS share_pct
FROM ranking
UNION ALL
SELECT 'leaders', CAST(row_number() OVER (ORDER BY count DESC, state) AS INTEGER) AS position, *, NULL
FROM leaders
QUALIFY position <= 20
UNION ALL
SELECT 'regions', CAST(row_number() OVER (ORDER BY count DESC, region) AS INTEGER), NULL, NULL,
       region, count, 100 * count / sum(count) OVER ()
FROM regions
