SELECT airport, icao24, callsign, event_time, start_distance,
       start_altitude, last_airborne_altitude, start_velocity, last_airborne_velocity
FROM ${approaches}
