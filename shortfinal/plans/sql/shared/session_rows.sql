WITH gaps AS (
    SELECT *, snapshot_time - lag(snapshot_time) OVER track AS time_gap
    FROM ${track_points}
    WINDOW track AS (PARTITION BY airport, icao24, callsign ORDER BY snapshot_time, row_seq)
),
numbered AS (
    SELECT *, coalesce(time_gap > 3600, true) AS new_session,
           (count_if(coalesce(time_gap > 3600, true)) OVER track)::BIGINT AS session
    FROM gaps
    WINDOW track AS (PARTITION BY airport, icao24, callsign ORDER BY snapshot_time, row_seq)
),
flagged AS (
    SELECT *, lag(on_ground) OVER (
               PARTITION BY airport, icao24, callsign, session ORDER BY snapshot_time, row_seq
           ) AS previous_on_ground
    FROM numbered
),
landed AS (
    SELECT *, on_ground AND NOT previous_on_ground AND distance_km <= 10 AS is_landing,
           previous_on_ground AND NOT on_ground AND distance_km <= 10 AS is_takeoff
    FROM flagged
)
SELECT *, min(snapshot_time) FILTER (is_landing)
              OVER (PARTITION BY airport, icao24, callsign, session) AS event_time
FROM landed
