SELECT * FROM (SELECT * REPLACE (${stripped(callsign)} AS callsign) FROM aircraft_states)
ORDER BY icao24 NULLS LAST, callsign NULLS LAST, snapshot_time, row_seq
