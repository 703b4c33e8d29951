SELECT lag(snapshot_time) OVER polls AS last_before, snapshot_time AS first_after,
       first_after - last_before AS gap_seconds,
       lag(aircraft) OVER polls AS aircraft_before, aircraft AS aircraft_after
FROM (SELECT snapshot_time, count(DISTINCT icao24) AS aircraft FROM aircraft_states GROUP BY ALL)
WINDOW polls AS (ORDER BY snapshot_time)
QUALIFY gap_seconds > 300
