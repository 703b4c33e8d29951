WITH hours AS (
    SELECT response_id, captured_at, unnest(map_entries(from_json(try_cast(body AS JSON),
        '"MAP(VARCHAR, MAP(VARCHAR, MAP(VARCHAR, JSON)))"'))) AS hour
    FROM weather_feed
),
places AS (
    SELECT *, ${parsed_time(hour.key)} AS weather_time, unnest(map_entries(hour.value)) AS entry
    FROM hours
),
kept AS (
    SELECT airport, weather_time, first(entry.value ORDER BY captured_at, response_id) AS observed
    FROM places JOIN airports ON entry.key = station_id
    WHERE entry.value IS NOT NULL AND weather_time IS NOT NULL
    GROUP BY ALL
),
fields AS (SELECT DISTINCT unnest(map_keys(observed)) AS field FROM kept),
readings AS (SELECT *, unnest((SELECT list(field) FROM fields)) AS field FROM kept)
SELECT airport, weather_time, field,
       CASE WHEN json_type(observed[field]) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN observed[field]::DOUBLE END AS reading,
       CASE WHEN json_type(observed[field]) = 'VARCHAR' THEN observed[field] ->> '$' END
           AS text_reading
FROM readings
