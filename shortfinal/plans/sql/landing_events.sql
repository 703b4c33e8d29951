SELECT airport, icao24, callsign, session, row_seq, snapshot_time, distance_km,
       baro_altitude, velocity, count(*) OVER visit AS transitions
FROM ${session_rows}
WHERE is_landing
WINDOW visit AS (PARTITION BY airport, icao24, callsign, session)
QUALIFY row_number() OVER (visit ORDER BY snapshot_time, row_seq) = 1
