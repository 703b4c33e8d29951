SELECT airport, icao24, callsign, event_time, start_time, landing_time, duration_seconds
FROM ${approaches}
