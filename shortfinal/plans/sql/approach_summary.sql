SELECT * EXCLUDE (approach_id) FROM ${approaches}
