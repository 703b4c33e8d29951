WITH changes AS (
    SELECT *, callsign IS DISTINCT FROM lag(callsign)
                  OVER (PARTITION BY icao24 ORDER BY snapshot_time, row_seq) AS changed
    FROM (SELECT * REPLACE (${stripped(callsign)} AS callsign) FROM aircraft_states)
    WHERE icao24 IS NOT NULL AND callsign != ''
),
runs AS (
    SELECT *, count(*) FILTER (changed)
                  OVER (PARTITION BY icao24 ORDER BY snapshot_time, row_seq) AS version
    FROM changes
)
SELECT icao24, version, callsign, min(snapshot_time) AS valid_from, max(snapshot_time) AS last_seen,
       lead(min(snapshot_time)) OVER (PARTITION BY icao24 ORDER BY version) AS valid_to,
       count(*) AS states
FROM runs
GROUP BY icao24, version, callsign
