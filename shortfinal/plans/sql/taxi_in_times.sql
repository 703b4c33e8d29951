WITH visits AS (
    SELECT *, coalesce(on_ground AND velocity BETWEEN 0 AND 1, false) AS standing,
           bool_or(is_landing) OVER (
               PARTITION BY airport, icao24, callsign, session ORDER BY snapshot_time, row_seq
           ) AS has_landed
    FROM ${session_rows}
)
SELECT airport, icao24, callsign, event_time,
       first(CASE WHEN standing THEN snapshot_time - event_time END ORDER BY snapshot_time, row_seq)
           FILTER (standing OR NOT on_ground) AS taxi_seconds
FROM visits
WHERE has_landed
GROUP BY ALL
