WITH steps AS (
    SELECT *, lag(point) OVER (PARTITION BY airport, approach_id ORDER BY point_no) AS p
    FROM ${approach_points} point
    WHERE phase = 'airborne'
),
crossings AS (
    SELECT *, (p.distance_km - 5) / (p.distance_km - distance_km) AS share
    FROM steps
    WHERE p.distance_km > 5 AND distance_km <= 5
    QUALIFY point_no = max(point_no) OVER (PARTITION BY airport, approach_id)
),
gates AS (
    SELECT airport, approach_id,
           (1 - share) * p.baro_altitude + share * baro_altitude
               - (SELECT max(elevation) FROM runways r WHERE r.airport = c.airport) AS height,
           (1 - share) * p.velocity + share * velocity AS velocity,
           (1 - share) * p.vertical_rate + share * vertical_rate AS vertical_rate
    FROM crossings c
)
SELECT *, coalesce(round(height, 6) > 300, false) AS too_high,
       coalesce(round(velocity, 6) > 75, false) AS too_fast,
       coalesce(round(vertical_rate, 6) < -5, false) AS sinking
FROM gates
WHERE too_high OR too_fast OR sinking
