WITH joined AS (
    SELECT a.airport, approach_id, has_weather
    FROM ${analytical} a LEFT JOIN ${hourly_weather} USING (airport, weather_time)
)
SELECT airport, count(approach_id) AS approaches, count(*) FILTER (has_weather) AS matched,
       approaches - matched AS unmatched,
       count(approach_id) FILTER (has_weather IS NULL) AS no_reading,
       count(*) FILTER (NOT has_weather) AS empty_reading,
       round_even(10000 * matched / nullif(approaches, 0), 0) / 100 AS coverage_percent
FROM airports LEFT JOIN joined USING (airport)
GROUP BY airport
