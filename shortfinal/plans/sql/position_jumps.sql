WITH fixes AS (
    SELECT * FROM (SELECT * REPLACE (${stripped(callsign)} AS callsign) FROM ${positioned_states})
    WHERE icao24 IS NOT NULL AND callsign IS NOT NULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY icao24, callsign, snapshot_time)
),
steps AS (
    SELECT s.row_seq, p.row_seq AS previous_row_seq, s.icao24, s.callsign, s.snapshot_time,
           s.snapshot_time - p.snapshot_time AS gap_seconds,
           ${geodesic_km(p.latitude, p.longitude, s.latitude, s.longitude)} AS step_km
    FROM fixes s ASOF JOIN fixes p
      ON s.icao24 = p.icao24 AND s.callsign = p.callsign AND s.snapshot_time > p.snapshot_time
)
SELECT *, 1000 * step_km / gap_seconds AS implied_speed
FROM steps
WHERE gap_seconds <= 300 AND implied_speed > 400
