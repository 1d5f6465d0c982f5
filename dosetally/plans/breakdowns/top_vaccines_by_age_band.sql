WITH banded AS (
    SELECT state, vaccine,
           CASE WHEN age < 12 THEN '0-11' WHEN age < 18 THEN '12-17' WHEN age < 40 THEN '18-39'
                WHEN age < 60 THEN '40-59' WHEN age >= 60 THEN '60+' ELSE 'unknown' END AS age_band
    FROM {{ parsed_doses }}
    WHERE usable
)
SELECT state, age_band, vaccine, count(*) AS count,
       CAST(rank() OVER (PARTITION BY state, age_band ORDER BY count(*) DESC) AS INTEGER) AS rank,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY state, age_band) AS share_pct
FROM banded
GROUP BY state, age_band, vaccine
QUALIFY rank <= 3
