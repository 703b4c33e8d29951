SELECT *, lead({'airport': airport, 'callsign': callsign, 'time': snapshot_time,
                'movement': movement})
              OVER (PARTITION BY icao24 ORDER BY snapshot_time, row_seq, airport) AS later
FROM ${runway_movements}
