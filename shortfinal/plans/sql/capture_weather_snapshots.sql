WITH entries AS ${weather_entries(weather_feed)}
SELECT response_id, strftime(captured_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS label,
       time_key, airport, observation_is_null, observation.*
FROM (SELECT DISTINCT response_id, captured_at, time_key FROM entries)
LEFT JOIN (
    SELECT response_id, time_key, airport, observation, observation IS NULL AS observation_is_null
    FROM entries JOIN airports ON place = station_id
) USING (response_id, time_key)
