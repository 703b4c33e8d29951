WITH bridged AS (
    SELECT * EXCLUDE (event_time), row_number() OVER visit AS point_no,
           on_ground AND distance_km <= 10 AND NOT lag(on_ground IGNORE NULLS) OVER visit AS lands
    FROM ${session_rows}
    WHERE event_time IS NULL
    WINDOW visit AS (PARTITION BY airport, icao24, callsign, session ORDER BY snapshot_time, row_seq)
),
hidden_rows AS (
    SELECT *, NULL AS approach_id, min(snapshot_time) FILTER (lands)
                  OVER (PARTITION BY airport, icao24, callsign, session) AS event_time
    FROM bridged
    QUALIFY snapshot_time <= event_time
)
SELECT * EXCLUDE (approach_id) FROM ${summaries(hidden_rows)}
