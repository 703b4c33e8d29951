SELECT ['airport_day', 'airport', 'day', 'total'][grouping(airport, utc_date) + 1] AS level,
       airport, utc_date, count(*) AS approaches, count(DISTINCT icao24) AS aircraft,
       count(*) - count(duration) AS zero_duration, avg(duration) AS mean_duration,
       quantile_cont(duration, 0.5) AS median_duration, quantile_cont(duration, 0.9) AS p90_duration
FROM (
    SELECT *, ${utc_date(landing_time)} AS utc_date, nullif(duration_seconds, 0) AS duration
    FROM ${approaches}
)
GROUP BY CUBE (airport, utc_date)
HAVING count(*) > 0
