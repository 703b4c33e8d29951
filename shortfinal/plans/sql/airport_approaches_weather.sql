SELECT * EXCLUDE (event_time) FROM ${analytical}
