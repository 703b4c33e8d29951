SELECT row_number() OVER (ORDER BY icao24 NULLS LAST, callsign NULLS LAST, snapshot_time, row_seq)
           AS sort_no, *
FROM (SELECT row_seq, icao24, ${stripped(callsign)} AS callsign, snapshot_time FROM aircraft_states)
