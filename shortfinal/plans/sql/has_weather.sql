SELECT airport, icao24, callsign, event_time, ${any_measure} AS has_weather FROM ${analytical}
