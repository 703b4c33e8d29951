WITH readable AS (SELECT * FROM ${polls} WHERE readable),
field_names AS (
    SELECT file_name, generate_subscripts(states, 1) AS state_no,
           array_to_string(list_sort(json_keys(unnest(states))), ',') AS fields
    FROM readable
),
kept AS (
    SELECT * EXCLUDE (state_no, snapshot_time),
           row_number() OVER (PARTITION BY file_name ORDER BY state_no) AS place,
           count(*) OVER (PARTITION BY file_name) AS entries
    FROM ${convert_state_snapshots} JOIN field_names USING (file_name, state_no)
    WHERE latitude BETWEEN 36.9 AND 42.2 AND longitude BETWEEN -9.6 AND -6.0
)
SELECT file_name, coalesce(place, 0) AS state_no, snapshot_time,
       coalesce(entries, 0) AS aircraft_count, kept.* EXCLUDE (file_name, place, entries)
FROM readable LEFT JOIN kept USING (file_name)
