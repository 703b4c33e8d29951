WITH flying AS (
    SELECT * FROM ${positioned_states}
    WHERE NOT on_ground AND icao24 IS NOT NULL AND baro_altitude IS NOT NULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY icao24, snapshot_time)
),
pairs AS (
    SELECT p.snapshot_time, p.icao24 AS icao24_a, q.icao24 AS icao24_b,
           ${geodesic_km(p.latitude, p.longitude, q.latitude, q.longitude)} AS distance_km,
           abs(p.baro_altitude - q.baro_altitude) AS altitude_gap
    FROM flying p JOIN flying q ON p.snapshot_time = q.snapshot_time AND p.icao24 < q.icao24
    WHERE abs(p.latitude - q.latitude) < 0.05
)
SELECT * FROM pairs WHERE distance_km <= 5 AND altitude_gap < 300
