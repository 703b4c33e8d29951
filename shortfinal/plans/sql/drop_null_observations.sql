SELECT file_name, time_key, airport, observation.*
FROM weather_observations
WHERE observation IS NOT NULL
