SELECT snapshot_time, strftime(${utc_time(snapshot_time)}, '%Y%m%d_%H%M%S') AS label,
       count(row_seq) OVER (PARTITION BY snapshot_time) AS aircraft_count,
       count(row_seq) OVER (PARTITION BY snapshot_time ORDER BY row_seq) AS state_no,
       kept.* EXCLUDE (row_seq, snapshot_time)
FROM (SELECT DISTINCT snapshot_time FROM aircraft_states)
LEFT JOIN ${filter_bbox} kept USING (snapshot_time)
