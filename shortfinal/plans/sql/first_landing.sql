SELECT airport, icao24, callsign, session, snapshot_time, row_seq FROM ${landing_events}
