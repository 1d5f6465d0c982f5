WITH results AS (
    SELECT 'default' AS rule_set, state, vaccine, count FROM {{ top_vaccines_by_state }}
    UNION ALL
    SELECT 'trimmed', * FROM {{ top_vaccines_trimmed }}
    UNION ALL
    SELECT 'first_seen', * FROM {{ top_vaccines_first_seen }}
), named AS (
    SELECT *, regexp_replace(vaccine, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS name
    FROM results
)
SELECT rule_set, state, vaccine, count,
       CAST(count(DISTINCT rule_set) OVER (PARTITION BY state, name) AS INTEGER) AS listed_by,
       count(DISTINCT rule_set) OVER (PARTITION BY state, name, count) = 3 AS same_count
FROM named
