SELECT * EXCLUDE (approach_id) FROM ${analytical}
