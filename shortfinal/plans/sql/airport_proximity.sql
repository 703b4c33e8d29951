SELECT row_seq, airport, distance_km,
       CASE WHEN distance_km <= 10 THEN 10 WHEN distance_km <= 20 THEN 20 ELSE 40 END::BIGINT
           AS ring_km,
       row_number() OVER (PARTITION BY row_seq ORDER BY distance_km, airport) = 1 AS is_nearest
FROM ${near_states}
