WITH paired AS (
    SELECT airport, metric, observed,
           unnest(['temperatura', 'intensidadeventokm', 'precacumulada', 'humidade', 'pressao'])
               AS measure,
           unnest([temperatura, intensidadeventokm, precacumulada, humidade, pressao]) AS measured
    FROM ${metrics}
),
fitted AS (
    SELECT airport, metric, measure, count(*) AS pairs,
           corr(observed, measured) AS correlation, regr_slope(observed, measured) AS slope,
           count(*) >= 3 AND count(DISTINCT observed) > 1 AND count(DISTINCT measured) > 1 AS valid
    FROM paired
    WHERE observed IS NOT NULL AND measured != -99
    GROUP BY ALL
)
SELECT airport, metric, measure, coalesce(pairs, 0) AS pairs,
       CASE WHEN valid THEN correlation END AS correlation, CASE WHEN valid THEN slope END AS slope
FROM (SELECT DISTINCT airport, metric, measure FROM paired)
LEFT JOIN fitted USING (airport, metric, measure)
