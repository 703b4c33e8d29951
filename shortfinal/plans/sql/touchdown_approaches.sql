SELECT a.*, w.* EXCLUDE (airport, weather_time)
FROM (
    SELECT airport, approach_id, icao24, callsign, start_time, event_time AS touchdown_time,
           event_time - start_time AS duration_seconds, event_time - landing_time AS shift_seconds,
           ${utc_hour(event_time)} AS weather_time,
           ${utc_hour(landing_time)} != weather_time AS hour_changed
    FROM ${approaches}
) a
LEFT JOIN ${dedup_weather} w ON a.airport = w.airport AND a.weather_time = w.weather_time
