SELECT file_name, state_no, snapshot_time, unnest(from_json(state, '{
           "icao24": "VARCHAR", "callsign": "VARCHAR", "latitude": "DOUBLE", "longitude": "DOUBLE",
           "on_ground": "BOOLEAN", "baro_altitude": "DOUBLE", "velocity": "DOUBLE",
           "vertical_rate": "DOUBLE", "true_track": "DOUBLE", "last_contact": "BIGINT",
           "squawk": "VARCHAR", "category": "BIGINT"}'))
FROM (
    SELECT file_name, snapshot_time, unnest(states) AS state,
           generate_subscripts(states, 1) AS state_no
    FROM ${polls}
)
