SELECT airport, icao24, callsign, event_time, landing_time, weather_time FROM ${analytical}
