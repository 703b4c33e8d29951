WITH stored AS ${analytical},
kept AS (
    SELECT airport, approach_id, landing_time, weather_time, intensidadeventokm, temperatura,
           radiacao, iddireccvento, precacumulada, intensidadevento, humidade, pressao,
           'kept' AS outcome
    FROM stored
    WHERE ${any_measure}
)
SELECT * FROM kept
UNION ALL BY NAME
SELECT *, CASE WHEN ${any_measure} THEN 'filled' ELSE 'missing' END AS outcome
FROM (SELECT airport, approach_id, landing_time, weather_time FROM stored WHERE NOT ${any_measure})
LEFT JOIN ${convert_weather_snapshots} USING (airport, weather_time)
