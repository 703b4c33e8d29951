SELECT ${utc_date(snapshot_time)} AS utc_date,
       count(DISTINCT snapshot_time) AS snapshots, count(*) AS records,
       count(DISTINCT [icao24]) AS unique_aircraft,
       count(*) - count(latitude) AS missing_latitude,
       count(*) - count(longitude) AS missing_longitude,
       count(*) - count(callsign) AS missing_callsign,
       count(*) - count(velocity) AS missing_velocity,
       count(*) - count(vertical_rate) AS missing_vertical_rate,
       count(*) FILTER (on_ground) AS on_ground_true,
       count(*) FILTER (NOT on_ground) AS on_ground_false,
       count(*) FILTER (vertical_rate IS NULL AND on_ground) AS missing_vertical_rate_on_ground,
       count(*) FILTER (vertical_rate IS NULL AND NOT on_ground) AS missing_vertical_rate_airborne
FROM aircraft_states
GROUP BY ALL
