SELECT count(*) FILTER (readable) AS snapshots,
       count(*) FILTER (NOT readable) AS unreadable_files,
       coalesce(sum(len(states)), 0)::BIGINT AS records,
       (SELECT count(DISTINCT [icao24]) FROM ${convert_state_snapshots}) AS unique_aircraft
FROM ${polls}
