SELECT approach_id, airport, icao24, callsign, event_time, session,
       min(snapshot_time) AS start_time,
       min(snapshot_time) FILTER (on_ground) AS landing_time,
       landing_time - start_time AS duration_seconds,
       count(*) AS points,
       count(*) FILTER (NOT on_ground) AS airborne_points,
       first(distance_km ORDER BY point_no) AS start_distance,
       min(distance_km) AS min_distance,
       first(baro_altitude ORDER BY point_no) FILTER (NOT on_ground) AS start_altitude,
       last(baro_altitude ORDER BY point_no) FILTER (NOT on_ground) AS last_airborne_altitude,
       first(velocity ORDER BY point_no) FILTER (NOT on_ground) AS start_velocity,
       last(velocity ORDER BY point_no) FILTER (NOT on_ground) AS last_airborne_velocity,
       avg(vertical_rate) FILTER (NOT on_ground) AS mean_vertical_rate
FROM $1
GROUP BY approach_id, airport, icao24, callsign, event_time, session
