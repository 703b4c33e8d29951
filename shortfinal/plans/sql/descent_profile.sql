SELECT airport, 2 * floor(distance_km / 2)::BIGINT AS band_km, count(*) AS points,
       count(DISTINCT approach_id) AS approaches,
       quantile_cont(baro_altitude, 0.1) AS altitude_p10,
       quantile_cont(baro_altitude, 0.5) AS altitude_p50,
       quantile_cont(baro_altitude, 0.9) AS altitude_p90,
       quantile_cont(velocity, 0.5) AS velocity_p50
FROM ${approach_rows}
WHERE NOT on_ground
GROUP BY ALL
