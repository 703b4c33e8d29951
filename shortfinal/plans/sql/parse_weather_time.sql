SELECT file_name, airport, time_key, ${parsed_time(time_key)} AS weather_time
FROM weather_observations
