WITH fixes AS (
    SELECT * FROM ${positioned_states}
    WHERE on_ground IS NOT NULL AND icao24 != '000000'
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY icao24, snapshot_time)
),
linked AS (
    SELECT *, lag(fixes) OVER path AS p, lead(fixes) OVER path AS n,
           coalesce(lag(on_ground) OVER path
                    OR snapshot_time - lag(snapshot_time) OVER path > 3600, true) AS opens
    FROM fixes
    WINDOW path AS (PARTITION BY icao24 ORDER BY snapshot_time)
),
steps AS (
    SELECT *, count_if(opens) OVER (PARTITION BY icao24 ORDER BY snapshot_time) AS leg,
           nullif(${stripped(callsign)}, '') AS label,
           ${geodesic_km(p.latitude, p.longitude, latitude, longitude)} AS step_km
    FROM linked
    WHERE NOT on_ground
),
legs AS (
    SELECT icao24, min(snapshot_time) AS first_time, max(snapshot_time) AS last_time,
           count(*) AS points,
           first(label ORDER BY uses DESC, label) AS callsign,
           sum(CASE WHEN NOT opens AND 1000 * step_km <= 400 * (snapshot_time - p.snapshot_time)
                    THEN step_km ELSE 0 END) AS flown_km,
           max(p.row_seq) FILTER (p.on_ground AND snapshot_time - p.snapshot_time <= 3600) AS left_at,
           max(n.row_seq) FILTER (n.on_ground AND n.snapshot_time - snapshot_time <= 3600) AS came_to
    FROM (SELECT *, count(label) OVER (PARTITION BY icao24, leg, label) AS uses FROM steps)
    GROUP BY icao24, leg
    HAVING count(*) > 1
),
nearest AS (
    SELECT row_seq, first(airport ORDER BY distance_km, airport) AS airport
    FROM ${near_states}
    WHERE distance_km <= 10
    GROUP BY row_seq
)
SELECT legs.* EXCLUDE (left_at, came_to), o.airport AS origin, d.airport AS destination
FROM legs LEFT JOIN nearest o ON o.row_seq = left_at LEFT JOIN nearest d ON d.row_seq = came_to
