SELECT ${utc_date(snapshot_time)} AS utc_date, count(row_seq) AS archived_rows,
       count(file_name) AS appended_rows, count(DISTINCT file_name) AS appended_files,
       count(DISTINCT icao24) AS aircraft,
       min(snapshot_time) AS first_time, max(snapshot_time) AS last_time
FROM ${union_snapshots}
GROUP BY ALL
