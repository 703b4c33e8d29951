SELECT airport, icao24, callsign, snapshot_time, row_seq, time_gap FROM ${session_rows}
