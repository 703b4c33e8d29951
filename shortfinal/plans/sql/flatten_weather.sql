SELECT file_name, time_key, place AS airport, observation.*
FROM ${weather_entries(weather_snapshots)}
WHERE place IS NOT NULL
