WITH weather AS ${dedup_weather},
hours AS (
    SELECT * FROM (
        SELECT min(weather_time) AS earliest, unnest(generate_series(
            date_trunc('hour', min(weather_time)), max(weather_time), INTERVAL 1 HOUR)) AS hour
        FROM weather
    )
    WHERE hour >= earliest
),
unusable AS (
    SELECT a.airport, hour, weather_time,
           hour - to_hours(row_number() OVER (PARTITION BY a.airport ORDER BY hour)) AS run
    FROM airports a JOIN hours ON true
    LEFT JOIN weather w ON w.airport = a.airport AND weather_time = hour
    WHERE NOT ${any_reading}
)
SELECT airport, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
       count(*) - count(weather_time) AS absent_hours
FROM unusable
GROUP BY airport, run
