SELECT * FROM ${dedup_weather} ORDER BY airport, weather_time
