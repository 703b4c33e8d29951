WITH all_states AS (
    SELECT * REPLACE (
        row_number() OVER (ORDER BY row_seq NULLS LAST, file_name, state_no) AS row_seq)
    FROM ${union_snapshots}
),
old AS ${approaches},
new AS (WITH aircraft_states AS (SELECT * FROM all_states) SELECT * FROM ${approaches})
SELECT airport, icao24, callsign, event_time,
       CASE WHEN old.session IS NULL THEN 'inserted'
            WHEN (old.session, old.start_time, old.landing_time, old.points, old.airborne_points)
               = (new.session, new.start_time, new.landing_time, new.points, new.airborne_points)
                THEN 'unchanged'
            ELSE 'updated' END AS change,
       new.* EXCLUDE (approach_id, airport, icao24, callsign, event_time)
FROM new LEFT JOIN old USING (airport, icao24, callsign, event_time)
UNION ALL BY NAME
SELECT * EXCLUDE (approach_id), 'deleted' AS change
FROM old ANTI JOIN new USING (airport, icao24, callsign, event_time)
