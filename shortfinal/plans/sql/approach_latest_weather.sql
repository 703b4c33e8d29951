SELECT a.airport, approach_id, landing_time, weather_time,
       landing_time - epoch(weather_time)::BIGINT AS age_seconds,
       w.* EXCLUDE (airport, weather_time)
FROM ${approaches} a
LEFT JOIN (
    SELECT airport, weather_time, nullif(COLUMNS(* EXCLUDE (airport, weather_time)), -99)
    FROM ${dedup_weather}
    WHERE ${any_reading}
) w ON a.airport = w.airport AND landing_time - epoch(weather_time) BETWEEN 0 AND 10800
QUALIFY row_number() OVER (PARTITION BY a.airport, approach_id ORDER BY weather_time DESC) = 1
