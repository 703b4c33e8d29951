SELECT airport, icao24, callsign, snapshot_time, row_seq, new_session FROM ${session_rows}
