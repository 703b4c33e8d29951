SELECT *, event_time - snapshot_time AS seconds_to_event,
       dense_rank() OVER (PARTITION BY airport ORDER BY event_time, icao24, callsign)
           AS approach_id,
       row_number() OVER (
           PARTITION BY airport, icao24, callsign, session ORDER BY snapshot_time, row_seq
       ) AS point_no
FROM ${session_rows}
WHERE snapshot_time <= event_time
