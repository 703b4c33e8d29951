WITH steps AS (
    SELECT *, lag(point) OVER (PARTITION BY airport, approach_id ORDER BY point_no) AS p
    FROM ${approach_points} point
    WHERE phase = 'airborne'
),
crossings AS (
    SELECT *, (p.distance_km - gate_km) / (p.distance_km - distance_km) AS share
    FROM steps JOIN unnest([30, 20, 10, 5]::BIGINT[]) gates(gate_km)
      ON p.distance_km > gate_km AND distance_km <= gate_km
    QUALIFY point_no = max(point_no) OVER (PARTITION BY airport, approach_id, gate_km)
)
SELECT airport, approach_id, gate_km,
       (1 - share) * p.seconds_to_event + share * seconds_to_event AS seconds_to_event,
       (1 - share) * p.latitude + share * latitude AS latitude,
       (1 - share) * p.longitude + share * longitude AS longitude,
       (1 - share) * p.baro_altitude + share * baro_altitude AS baro_altitude,
       (1 - share) * p.velocity + share * velocity AS velocity
FROM crossings
