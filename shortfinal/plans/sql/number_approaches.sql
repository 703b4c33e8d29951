SELECT airport, icao24, callsign, event_time, approach_id FROM ${approaches}
