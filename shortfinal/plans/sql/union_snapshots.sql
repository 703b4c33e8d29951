SELECT * FROM aircraft_states UNION ALL BY NAME SELECT * FROM ${convert_state_snapshots}
