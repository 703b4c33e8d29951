SELECT airport, icao24, callsign, session,
       min(snapshot_time) AS first_time, max(snapshot_time) AS last_time,
       count(*) AS points, min(distance_km) AS min_distance,
       CASE WHEN bool_or(is_landing) THEN 'landed'
            WHEN bool_or(is_takeoff) THEN 'departed'
            WHEN last(distance_km <= 10 AND baro_altitude < 500 AND vertical_rate < 0
                      ORDER BY snapshot_time, row_seq) FILTER (NOT on_ground)
                THEN 'probable_landing'
            WHEN bool_and(NOT on_ground) THEN 'airborne_only'
            WHEN bool_and(on_ground) THEN 'ground_only'
            ELSE 'other' END AS outcome
FROM ${session_rows}
GROUP BY ALL
