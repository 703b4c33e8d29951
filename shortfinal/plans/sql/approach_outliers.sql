WITH centred AS (
    SELECT airport, approach_id, metric, observed,
           median(observed) OVER (PARTITION BY airport, metric) AS typical
    FROM ${metrics}
),
scaled AS (
    SELECT *, median(abs(observed - typical)) OVER (PARTITION BY airport, metric) AS spread
    FROM centred
)
SELECT *, 0.6745 * (observed - typical) / spread AS score
FROM scaled
WHERE spread >= 0.000001 AND abs(score) > 3.5
