SELECT approach_id, callsign, landing_datetime, weather_time, duration_seconds,
       last_airborne_velocity, mean_vertical_rate, temperatura, intensidadeventokm,
       iddireccvento, precacumulada, humidade, pressao
FROM ${build_approaches_weather}
WHERE approach_id <= 20
