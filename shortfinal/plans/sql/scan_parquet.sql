SELECT * FROM aircraft_states
