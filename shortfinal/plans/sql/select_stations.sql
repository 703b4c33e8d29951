SELECT response_id, time_key, airport, station_id, observation.*
FROM ${weather_entries(weather_feed)} JOIN airports ON place = station_id
