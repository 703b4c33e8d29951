SELECT airport, icao24, callsign, snapshot_time, row_seq, on_ground, previous_on_ground
FROM ${session_rows}
