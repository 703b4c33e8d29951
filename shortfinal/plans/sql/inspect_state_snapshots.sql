WITH aircraft_states AS ${convert_state_snapshots},
counters AS (
    SELECT * FROM ${snapshot_totals}
    POSITIONAL JOIN ${null_profile}
    POSITIONAL JOIN ${ground_state_counts}
    POSITIONAL JOIN ${missing_vertical_rate_by_state}
)
SELECT * FROM (UNPIVOT counters ON COLUMNS(*) INTO NAME metric VALUE total)
UNION ALL
SELECT 'within_' || radius_km || '_km_' || airport, records FROM ${airport_ring_counts}
