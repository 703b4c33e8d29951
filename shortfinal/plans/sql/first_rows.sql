SELECT * FROM ${project_reports} ORDER BY snapshot_time, icao24, callsign LIMIT 20
