WITH offered AS (
    SELECT airport, count(*) AS observations, count(*) FILTER (observation IS NULL) AS missing,
           count(*) FILTER (observation IS NOT NULL AND ${parsed_time(time_key)} IS NULL)
               AS bad_time
    FROM weather_observations
    GROUP BY ALL
)
SELECT airport, observations, missing, bad_time,
       observations - missing - bad_time - count(weather_time) AS repeated,
       count(weather_time) AS kept,
       count(*) FILTER (list_contains(${measures}, -99)) AS kept_with_marker,
       min(weather_time) AS first_time, max(weather_time) AS last_time
FROM offered LEFT JOIN ${dedup_weather} USING (airport)
GROUP BY airport, observations, missing, bad_time
