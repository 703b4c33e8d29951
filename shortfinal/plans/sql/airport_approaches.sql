SELECT * EXCLUDE (event_time) FROM ${approaches}
