SELECT airport, row_seq, icao24, callsign, snapshot_time, distance_km, on_ground,
       time_gap, new_session, session, previous_on_ground
FROM ${session_rows}
