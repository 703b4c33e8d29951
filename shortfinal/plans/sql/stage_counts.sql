WITH tracked AS ${session_rows},
analytical AS ${analytical},
counted AS (
    SELECT airport, 'nearby' AS stage FROM ${near_states}
    UNION ALL SELECT airport, 'tracked' FROM tracked
    UNION ALL SELECT airport, 'sessions' FROM tracked WHERE new_session
    UNION ALL SELECT airport, 'transitions' FROM tracked WHERE is_landing
    UNION ALL SELECT airport, 'approaches' FROM analytical
    UNION ALL SELECT airport, 'points' FROM tracked WHERE snapshot_time <= event_time
    UNION ALL SELECT airport, 'weather' FROM ${dedup_weather}
    UNION ALL SELECT airport, 'matched' FROM analytical WHERE ${any_measure}
),
grid AS (
    SELECT airport, unnest(['nearby', 'tracked', 'sessions', 'transitions', 'approaches',
                            'points', 'weather', 'matched']) AS stage
    FROM airports
)
SELECT airport, stage, count(counted.stage) AS total
FROM grid LEFT JOIN counted USING (airport, stage)
GROUP BY ALL
UNION ALL SELECT airport, 'states', (SELECT count(*) FROM aircraft_states) FROM airports
UNION ALL SELECT airport, 'positioned', (SELECT count(*) FROM ${positioned_states}) FROM airports
