WITH firsts AS (
    SELECT place AS station_id, ${parsed_time(time_key)} AS weather_time, observation
    FROM ${weather_entries(weather_feed)}
    WHERE observation IS NOT NULL AND weather_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place, time_key ORDER BY captured_at, response_id) = 1
),
pairs AS (
    SELECT a.airport, s.station_id, coalesce(a.station_id = s.station_id, false) AS is_own,
           ${geodesic_km(a.latitude, a.longitude, s.latitude, s.longitude)} AS distance_km
    FROM airports a JOIN stations s ON abs(a.latitude - s.latitude) < 0.5
)
SELECT airport, weather_time, station_id, distance_km, is_own, observation.*
FROM firsts JOIN pairs USING (station_id)
WHERE distance_km <= 50 AND observation.temperatura != -99 AND observation.intensidadevento != -99
QUALIFY row_number() OVER (PARTITION BY airport, weather_time ORDER BY distance_km, station_id) = 1
