WITH aircraft_states AS (
    SELECT *, row_number() OVER (ORDER BY file_name, state_no) AS row_seq
    FROM ${convert_state_snapshots}
),
weather_observations AS (
    SELECT file_name, time_key, place AS airport, observation
    FROM ${weather_entries(weather_snapshots)}
)
SELECT * FROM ${build_approaches_weather}
