WITH grid AS (
    SELECT airport, approach_km::BIGINT AS approach_km, landing_km::BIGINT AS landing_km,
           gap_seconds::BIGINT AS gap_seconds, row_number() OVER () AS variant
    FROM airports, unnest([20, 40]) a(approach_km), unnest([1, 10, 20]) l(landing_km),
         unnest([900, 3600, 7200]) g(gap_seconds)
),
steps AS (
    SELECT *, coalesce(snapshot_time - lag(snapshot_time) OVER track > gap_seconds, true) AS opens,
           lag(on_ground) OVER track AS was_on_ground
    FROM grid JOIN ${track_points} USING (airport)
    WHERE distance_km <= approach_km
    WINDOW track AS (PARTITION BY variant, icao24, callsign ORDER BY snapshot_time, row_seq)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
               PARTITION BY variant, icao24, callsign ORDER BY snapshot_time, row_seq) AS session
    FROM steps
),
landed AS (
    SELECT *, min(snapshot_time)
                  FILTER (NOT opens AND on_ground AND NOT was_on_ground
                          AND distance_km <= landing_km)
                  OVER (PARTITION BY variant, icao24, callsign, session) AS event_time
    FROM numbered
),
visits AS (
    SELECT airport, approach_km, landing_km, gap_seconds, icao24, callsign, session, event_time,
           count(*) FILTER (snapshot_time <= event_time) AS size,
           min(snapshot_time) FILTER (on_ground AND snapshot_time <= event_time)
               - min(snapshot_time) AS duration
    FROM landed
    GROUP BY ALL
)
SELECT airport, approach_km, landing_km, gap_seconds, count(session) AS sessions,
       count(event_time) AS approaches, coalesce(sum(size), 0)::BIGINT AS points,
       avg(duration) AS mean_duration
FROM grid LEFT JOIN visits USING (airport, approach_km, landing_km, gap_seconds)
GROUP BY ALL
