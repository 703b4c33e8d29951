SELECT * FROM ${convert_state_snapshots}
