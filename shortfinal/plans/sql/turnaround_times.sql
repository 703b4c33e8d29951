SELECT airport, icao24, row_seq AS landing_row_seq, snapshot_time AS landed_at,
       later.time AS departed_at, later.time - snapshot_time AS ground_seconds,
       callsign AS arrival_callsign, later.callsign AS departure_callsign
FROM ${next_movements}
WHERE movement = 'landing' AND later.movement = 'takeoff' AND later.airport = airport
  AND ground_seconds BETWEEN 600 AND 86400
