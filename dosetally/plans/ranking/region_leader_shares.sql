WITH counts AS (
    SELECT state, count(*) AS count FROM {{ parsed_doses }} WHERE usable GROUP BY state, vaccine
), leaders AS (
    SELECT state, max(count) AS count FROM counts GROUP BY state
), regions AS (
    SELECT region, CAST(sum(count) AS BIGINT) AS count FROM leaders JOIN state_regions USING (state) GROUP BY region
), shares AS (
    SELECT *, sum(count) OVER () AS total, (2000 * count + total) // (2 * total) AS tenths FROM regions
)
SELECT region, count, 100 * count / total AS share_pct, concat(tenths // 10, '.', tenths % 10, '%') AS share_label
FROM shares
ORDER BY count DESC, region
