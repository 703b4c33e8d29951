SELECT row_seq, ${stripped(callsign)} AS callsign FROM aircraft_states
