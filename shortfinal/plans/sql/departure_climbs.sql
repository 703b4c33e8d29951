WITH runs AS (
    SELECT *, count_if(on_ground) OVER (visit ORDER BY snapshot_time, row_seq) AS run,
           count_if(on_ground) OVER visit AS last_run
    FROM ${session_rows}
    WINDOW visit AS (PARTITION BY airport, icao24, callsign, session)
),
climbs AS (
    SELECT airport, icao24, callsign, session, run < last_run AS returned, count(*) AS points,
           avg(vertical_rate) AS climb_rate,
           first(runs ORDER BY snapshot_time, row_seq) AS s,
           last(runs ORDER BY snapshot_time, row_seq) AS e
    FROM runs
    WHERE NOT on_ground
    GROUP BY airport, icao24, callsign, session, run, last_run
    HAVING bool_or(is_takeoff)
),
located AS (
    SELECT *, e.latitude - latitude AS north,
           ((e.longitude - longitude + 540) % 360 - 180) * cos(radians(latitude)) AS east
    FROM climbs JOIN airports USING (airport)
)
SELECT airport, s.row_seq, icao24, callsign, session, s.snapshot_time AS takeoff_time,
       e.snapshot_time - s.snapshot_time AS duration_seconds, points, returned,
       s.baro_altitude AS start_altitude, s.velocity AS start_velocity,
       e.baro_altitude AS exit_altitude, e.velocity AS exit_velocity,
       e.distance_km AS exit_distance, climb_rate,
       CASE WHEN north != 0 OR east != 0 THEN (degrees(atan2(east, north)) + 360) % 360 END
           AS exit_bearing
FROM located
