SELECT ${utc_date(event_time)} AS utc_date, * EXCLUDE (approach_id)
FROM ${analytical}
WHERE utc_date = (SELECT max(${utc_date(snapshot_time)}) - 1 FROM aircraft_states)
