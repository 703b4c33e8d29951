WITH flying AS (SELECT * FROM ${approach_rows} WHERE NOT on_ground)
SELECT airport, approach_id, snapshot_time AS low_time, baro_altitude AS low_altitude,
       distance_km AS low_distance, seconds_to_event AS extra_seconds
FROM flying low
WHERE distance_km <= 5 AND baro_altitude <= 300 AND vertical_rate < 0 AND 2 <= (
    SELECT count(DISTINCT later.snapshot_time)
    FROM flying later
    WHERE later.airport = low.airport AND later.approach_id = low.approach_id
      AND later.snapshot_time > low.snapshot_time
      AND later.baro_altitude - low.baro_altitude >= 300
)
QUALIFY row_number() OVER (PARTITION BY airport, approach_id ORDER BY point_no) = 1
