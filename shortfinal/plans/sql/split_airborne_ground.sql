SELECT airport, approach_id, phase, count(*) AS points,
       min(snapshot_time) AS first_time, max(snapshot_time) AS last_time
FROM ${approach_points}
GROUP BY ALL
