SELECT *, count(*) OVER poll AS copies,
       count(DISTINCT (latitude, longitude, on_ground, baro_altitude, velocity, vertical_rate,
                       true_track, last_contact)) OVER poll > 1 AS conflicting
FROM (SELECT * REPLACE (${stripped(callsign)} AS callsign) FROM aircraft_states)
WINDOW poll AS (PARTITION BY icao24, callsign, snapshot_time)
QUALIFY row_seq = min(row_seq) OVER poll
