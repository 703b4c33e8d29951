SELECT floor(latitude * 16)::BIGINT AS lat_cell, floor(longitude * 16)::BIGINT AS lon_cell,
       floor(baro_altitude / 1000)::BIGINT AS altitude_band, count(*) AS records,
       count(DISTINCT icao24) AS aircraft,
       count(DISTINCT ${utc_hour(snapshot_time)}) AS active_hours, avg(velocity) AS mean_velocity
FROM ${filter_bbox}
WHERE NOT on_ground AND baro_altitude IS NOT NULL
GROUP BY ALL
