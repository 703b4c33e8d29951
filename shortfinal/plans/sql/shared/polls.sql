SELECT file_name, captured_at, body, readable,
       CASE WHEN readable THEN (document ->> 'timestamp')::BIGINT END AS snapshot_time,
       CASE WHEN readable THEN (document ->> 'aircraft_count')::BIGINT END AS aircraft_count,
       CASE WHEN readable THEN json_extract(document, '$.states[*]') END AS states
FROM (
    SELECT *, try_cast(body AS JSON) AS document,
           coalesce(json_type(document, '$.timestamp') LIKE '%BIGINT'
                    AND json_type(document, '$.states') = 'ARRAY', false) AS readable
    FROM state_snapshots
)
