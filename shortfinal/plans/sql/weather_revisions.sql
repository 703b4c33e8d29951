WITH observed AS (
    SELECT DISTINCT airport, ${parsed_time(time_key)} AS weather_time, file_name, observation.*
    FROM weather_observations
    WHERE observation IS NOT NULL AND weather_time IS NOT NULL
),
readings AS (
    SELECT airport, weather_time, file_name, unnest(${measures}) AS reading,
           unnest(['intensidadeventokm', 'temperatura', 'radiacao', 'iddireccvento',
                   'precacumulada', 'intensidadevento', 'humidade', 'pressao']) AS measure
    FROM observed
),
compared AS (
    SELECT *, first_value(reading) OVER (
               PARTITION BY airport, weather_time, measure ORDER BY file_name) AS first_reading
    FROM readings
)
SELECT airport, weather_time, measure, count(DISTINCT [reading]) AS versions, count(*) AS files,
       first_reading, last(reading ORDER BY file_name) AS last_reading,
       min(file_name) FILTER (reading IS DISTINCT FROM first_reading) AS changed_in
FROM compared
GROUP BY ALL
HAVING versions > 1
