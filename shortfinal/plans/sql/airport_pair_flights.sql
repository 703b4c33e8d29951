SELECT airport AS origin, later.airport AS destination, count(*) AS flights,
       count(DISTINCT icao24) AS aircraft, min(flown) AS min_seconds,
       median(flown) AS median_seconds, max(flown) AS max_seconds
FROM (SELECT *, later.time - snapshot_time AS flown FROM ${next_movements})
WHERE movement = 'takeoff' AND later.movement = 'landing' AND later.airport != airport
  AND flown BETWEEN 300 AND 14400
GROUP BY ALL
