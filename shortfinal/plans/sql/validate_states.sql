SELECT row_seq, snapshot_time, icao24,
       concat_ws(',',
           CASE WHEN icao24 IS NULL THEN 'no_icao24' END,
           CASE WHEN callsign IS NULL THEN 'no_callsign' END,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position' END,
           CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_position' END,
           CASE WHEN on_ground IS NULL THEN 'no_ground_flag' END) AS reasons,
       len(string_split(reasons, ',')) AS reason_count
FROM aircraft_states
WHERE reasons != ''
