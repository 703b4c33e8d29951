WITH labelled AS (
    SELECT *, upper(regexp_extract(callsign, '^([A-Za-z]{3})[0-9]', 1)) AS operator,
           count(*) OVER (PARTITION BY airport) AS total
    FROM ${approaches}
)
SELECT airport, row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, operator) AS place,
       operator, count(*) AS approaches, count(DISTINCT icao24) AS aircraft,
       count(*) / total AS share
FROM labelled
WHERE operator != ''
GROUP BY airport, operator, total
QUALIFY place <= 5
