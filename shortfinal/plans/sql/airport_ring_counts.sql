SELECT ring.airport, radius_km, count(distance_km) AS records
FROM (SELECT airport, unnest([10, 20, 40])::BIGINT AS radius_km FROM airports) ring
LEFT JOIN ${near_states} n
       ON n.airport = ring.airport AND distance_km <= radius_km AND NOT on_ground
GROUP BY ALL
