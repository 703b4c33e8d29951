WITH stored AS (SELECT *, ${measures} AS compared FROM ${dedup_weather}),
arriving AS (SELECT *, ${measures} AS compared FROM ${convert_weather_snapshots})
SELECT stored.* EXCLUDE (compared),
       CASE WHEN arriving.compared IS NULL THEN 'untouched'
            WHEN arriving.compared IS NOT DISTINCT FROM stored.compared THEN 'confirmed'
            ELSE 'disputed' END AS outcome
FROM stored LEFT JOIN arriving USING (airport, weather_time)
UNION ALL
SELECT * EXCLUDE (compared), 'inserted' FROM arriving ANTI JOIN stored USING (airport, weather_time)
