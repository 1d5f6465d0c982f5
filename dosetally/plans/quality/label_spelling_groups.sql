WITH RECURSIVE labels AS (
    SELECT regexp_replace(regexp_extract(upper(vacina_nome), '^(?:COVID-19[\t-\r ]+)?([^-]+)', 1),
                          '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS label,
           count(*) AS doses
    FROM dose_records
    GROUP BY 1
    HAVING label <> ''
), gaps AS (
    SELECT label, gap, left(label, gap - 1) || substr(label, gap + 1) AS remainder
    FROM (SELECT label, unnest(generate_series(1, length(label))) AS gap FROM labels WHERE length(label) >= 5)
), insertions AS (
    SELECT label, remainder FROM gaps WHERE remainder IN (SELECT label FROM gaps)
), links(one, other) AS (
    SELECT a.label, b.label FROM gaps AS a JOIN gaps AS b USING (gap, remainder)
    UNION SELECT label, remainder FROM insertions
    UNION SELECT remainder, label FROM insertions
), reach(label, member) AS (
    SELECT label, label FROM labels
    UNION SELECT label, other FROM reach JOIN links ON member = one
)
SELECT own.label, own.doses,
       first(members.label ORDER BY members.doses DESC, members.label) AS canonical,
       count(*) AS group_labels,
       CAST(sum(members.doses) AS BIGINT) AS group_doses
FROM labels AS own
JOIN reach ON reach.label = own.label
JOIN labels AS members ON members.label = reach.member
GROUP BY own.label, own.doses
