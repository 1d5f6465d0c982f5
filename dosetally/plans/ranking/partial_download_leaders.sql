WITH placed AS (
    SELECT state, vaccine, usable, seq - min(seq) OVER () AS place, max(seq) OVER () - min(seq) OVER () + 1 AS places
    FROM {{ parsed_doses }}
), leaders AS (
    SELECT state, download_pct, vaccine, count(*) AS count
    FROM (SELECT *, CAST(unnest(generate_series(10, 100, 10)) AS INTEGER) AS download_pct FROM placed)
    WHERE usable AND 100 * place < download_pct * places
    GROUP BY state, download_pct, vaccine
    QUALIFY row_number() OVER (PARTITION BY state, download_pct ORDER BY count(*) DESC, vaccine) = 1
)
SELECT *, vaccine = first(vaccine) OVER (PARTITION BY state ORDER BY download_pct DESC) AS is_final
FROM leaders
