SELECT file_name,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN file_name > min(file_name) OVER (PARTITION BY body) THEN 'repeated'
            WHEN aircraft_count IS DISTINCT FROM len(states) THEN 'miscounted'
            WHEN len(states) = 0 THEN 'empty'
            ELSE 'sound' END AS status,
       snapshot_time, aircraft_count AS declared_count, len(states) AS listed_count,
       floor(epoch(captured_at))::BIGINT - snapshot_time AS lag_seconds
FROM ${polls}
