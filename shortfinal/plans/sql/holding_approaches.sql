WITH turns AS (
    SELECT *, floor(true_track) - lag(floor(true_track))
                  OVER (PARTITION BY airport, approach_id ORDER BY point_no) AS turn
    FROM ${approach_rows}
    WHERE NOT on_ground AND distance_km > 20 AND true_track IS NOT NULL
)
SELECT airport, approach_id, sum(turn - 360 * floor((turn + 180) / 360))::BIGINT AS net_turn,
       round(abs(net_turn) / 360)::BIGINT AS circles,
       max(snapshot_time) - min(snapshot_time) AS outer_seconds
FROM turns
GROUP BY airport, approach_id
HAVING abs(net_turn) >= 300
