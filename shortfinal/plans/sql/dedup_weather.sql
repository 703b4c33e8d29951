SELECT weather_time, airport, observation.*
FROM (SELECT *, ${parsed_time(time_key)} AS weather_time FROM weather_observations)
WHERE observation IS NOT NULL AND weather_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY airport, weather_time ORDER BY file_name) = 1
