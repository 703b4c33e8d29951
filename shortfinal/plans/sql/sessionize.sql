SELECT airport, icao24, callsign, snapshot_time, row_seq, session FROM ${session_rows}
