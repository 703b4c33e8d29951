SELECT * FROM aircraft_states
WHERE latitude BETWEEN 36.9 AND 42.2 AND longitude BETWEEN -9.6 AND -6.0
