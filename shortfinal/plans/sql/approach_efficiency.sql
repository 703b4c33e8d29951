WITH flying AS (
    SELECT *, lag(point) OVER path AS p, first_value(point) OVER path AS origin
    FROM ${approach_points} point
    WHERE phase = 'airborne'
    WINDOW path AS (PARTITION BY airport, approach_id ORDER BY point_no)
),
steps AS (
    SELECT *, ${geodesic_km(f.p.latitude, f.p.longitude, f.latitude, f.longitude)} AS step_km,
           ${geodesic_km(f.origin.latitude, f.origin.longitude, f.latitude, f.longitude)} AS away_km
    FROM flying f
)
SELECT airport, approach_id, coalesce(sum(step_km), 0) AS flown_km,
       last(away_km ORDER BY point_no) AS direct_km, flown_km / nullif(direct_km, 0) AS stretch,
       max(snapshot_time) - min(snapshot_time) AS airborne_seconds,
       coalesce(sum(snapshot_time - p.snapshot_time) FILTER (abs(p.vertical_rate) < 1.5), 0)::BIGINT
           AS level_seconds
FROM steps
GROUP BY airport, approach_id
