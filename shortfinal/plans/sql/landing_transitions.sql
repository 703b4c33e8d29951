SELECT airport, icao24, callsign, session, snapshot_time, row_seq, distance_km
FROM ${session_rows}
WHERE is_landing
