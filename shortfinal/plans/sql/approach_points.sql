SELECT airport, approach_id, point_no, row_seq, snapshot_time, seconds_to_event,
       CASE on_ground WHEN true THEN 'ground' WHEN false THEN 'airborne' ELSE 'unknown' END
           AS phase,
       distance_km, latitude, longitude, baro_altitude, velocity, vertical_rate, true_track
FROM ${approach_rows}
