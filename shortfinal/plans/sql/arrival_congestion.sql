WITH landed AS ${approaches}
SELECT a.airport, a.approach_id,
       a.landing_time - max(b.landing_time)
           FILTER ((b.landing_time, b.approach_id) < (a.landing_time, a.approach_id))
           AS spacing_seconds,
       count(*) FILTER (a.start_time BETWEEN b.start_time AND b.landing_time) AS under_way,
       count(*) FILTER (b.start_time <= a.landing_time AND a.start_time <= b.landing_time)
           AS overlapping,
       count(*) FILTER (a.landing_time - b.landing_time BETWEEN 1 AND 3600) AS landed_last_hour
FROM landed a LEFT JOIN landed b ON a.airport = b.airport AND a.approach_id != b.approach_id
GROUP BY a.airport, a.approach_id, a.landing_time
