WITH airports AS ${lisbon}
SELECT * EXCLUDE (airport_latitude) FROM ${near_states}
