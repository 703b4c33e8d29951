WITH listed AS (SELECT file_name, snapshot_time, unnest(states) AS state FROM ${polls})
SELECT key AS field, count(DISTINCT file_name) AS files, count(*) AS entries,
       count(*) FILTER (type = 'NULL') AS null_entries,
       (SELECT count(*) FROM listed) - count(*) AS absent_entries,
       min(snapshot_time) AS first_time, max(snapshot_time) AS last_time
FROM listed, json_each(state)
WHERE key IS NOT NULL
GROUP BY key
