SELECT * FROM ${first_landing} ORDER BY snapshot_time, icao24, callsign, airport
