SELECT a.*, w.* EXCLUDE (airport, weather_time)
FROM (
    SELECT *, ${utc_time(landing_time)} AS landing_datetime,
           ${utc_hour(landing_time)} AS weather_time
    FROM ${approaches}
) a
LEFT JOIN ${dedup_weather} w ON a.airport = w.airport AND a.weather_time = w.weather_time
