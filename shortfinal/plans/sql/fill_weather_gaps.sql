WITH readings AS (
    SELECT airport, epoch(weather_time)::BIGINT AS second,
           unnest(['temperatura', 'humidade', 'pressao', 'intensidadevento']) AS measure,
           unnest([temperatura, humidade, pressao, intensidadevento]) AS value
    FROM ${dedup_weather}
    WHERE minute(weather_time) = 0
),
known AS (SELECT * FROM readings WHERE value != -99),
grid AS (
    SELECT airport, measure, unnest(generate_series(min(second), max(second), 3600)) AS second
    FROM readings
    GROUP BY airport, measure
)
SELECT g.airport, ${utc_time(g.second)} AS weather_time, g.measure,
       CASE WHEN a.second = b.second THEN a.value
            WHEN b.second - a.second <= 6 * 3600 THEN round(
                a.value + (b.value - a.value) * (g.second - a.second) / (b.second - a.second), 6)
       END AS reading,
       CASE WHEN a.second = b.second THEN 'observed'
            WHEN reading IS NOT NULL THEN 'interpolated' ELSE 'missing' END AS origin
FROM grid g
ASOF LEFT JOIN known a ON a.airport = g.airport AND a.measure = g.measure AND a.second <= g.second
ASOF LEFT JOIN known b ON b.airport = g.airport AND b.measure = g.measure AND b.second >= g.second
