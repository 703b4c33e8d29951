SELECT * FROM ${positioned_states} WHERE NOT on_ground
