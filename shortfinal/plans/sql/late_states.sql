SELECT ${utc_date(snapshot_time)} AS utc_date, count(*) AS states,
       count(*) FILTER (lateness > 0) AS late, count(*) FILTER (lateness > 60) AS late_over_minute,
       count(*) FILTER (lateness > 3600) AS late_over_hour, max(lateness) AS max_lateness
FROM (
    SELECT snapshot_time, max(snapshot_time) OVER (ORDER BY row_seq) - snapshot_time AS lateness
    FROM aircraft_states
)
GROUP BY ALL
