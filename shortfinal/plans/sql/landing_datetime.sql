SELECT airport, icao24, callsign, event_time, landing_time, landing_datetime FROM ${analytical}
