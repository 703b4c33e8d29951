WITH airports AS ${lisbon}
SELECT icao24, callsign, session, snapshot_time, distance_km, baro_altitude, velocity
FROM ${landing_events}
