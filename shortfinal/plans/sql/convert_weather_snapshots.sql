WITH weather_observations AS (
    SELECT file_name, time_key, place AS airport, observation
    FROM ${weather_entries(weather_snapshots)}
)
SELECT * FROM ${dedup_weather}
