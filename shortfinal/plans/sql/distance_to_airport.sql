SELECT row_seq, ${geodesic_km(s.latitude, s.longitude, 38.7742e0, -9.1342e0)} AS distance_km
FROM aircraft_states LEFT JOIN ${positioned_states} s USING (row_seq)
