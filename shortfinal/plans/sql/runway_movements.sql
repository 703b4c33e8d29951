SELECT airport, row_seq, icao24, callsign, session, snapshot_time,
       CASE WHEN on_ground THEN 'landing' ELSE 'takeoff' END AS movement,
       row_number() OVER visit AS movement_no,
       coalesce(on_ground AND NOT lead(on_ground) OVER visit
                AND lead(snapshot_time) OVER visit - snapshot_time <= 120, false) AS touch_and_go
FROM ${session_rows}
WHERE is_landing OR is_takeoff
WINDOW visit AS (PARTITION BY airport, icao24, callsign, session ORDER BY snapshot_time, row_seq)
