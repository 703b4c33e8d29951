WITH traffic AS (
    SELECT airport, ${utc_date(snapshot_time)} AS utc_date, count(*) AS airborne_records
    FROM ${near_states}
    WHERE NOT on_ground
    GROUP BY ALL
),
arrivals AS (
    SELECT airport, ${utc_date(landing_time)} AS utc_date, count(*) AS approaches,
           count(low_time) AS went_around, count(net_turn) AS held
    FROM ${approaches}
    LEFT JOIN ${go_arounds} USING (airport, approach_id)
    LEFT JOIN ${holding_approaches} USING (airport, approach_id)
    GROUP BY ALL
),
conditions AS (
    SELECT airport, weather_time::DATE AS utc_date,
           count(*) FILTER (${any_reading}) AS weather_hours,
           avg(nullif(temperatura, -99)) AS mean_temperature,
           max(nullif(intensidadeventokm, -99)) AS max_wind,
           sum(nullif(precacumulada, -99)) AS total_rain
    FROM ${dedup_weather}
    GROUP BY ALL
)
SELECT airport, utc_date, coalesce(airborne_records, 0) AS airborne_records,
       coalesce(approaches, 0) AS approaches, coalesce(went_around, 0) AS went_around,
       coalesce(held, 0) AS held, coalesce(weather_hours, 0) AS weather_hours,
       mean_temperature, max_wind, total_rain
FROM airports
JOIN (SELECT DISTINCT ${utc_date(snapshot_time)} AS utc_date FROM aircraft_states) ON true
LEFT JOIN traffic USING (airport, utc_date)
LEFT JOIN arrivals USING (airport, utc_date)
LEFT JOIN conditions USING (airport, utc_date)
