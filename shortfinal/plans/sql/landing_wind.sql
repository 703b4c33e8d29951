SELECT airport, approach_id, final_track,
       CASE WHEN iddireccvento = 9 THEN 0
            WHEN iddireccvento BETWEEN 1 AND 8 THEN 45 * (iddireccvento - 1) END AS wind_from,
       CASE WHEN intensidadevento >= 0 THEN intensidadevento END AS wind_speed,
       round(wind_speed * cos(radians(wind_from - final_track)), 4) AS headwind,
       round(wind_speed * sin(radians(wind_from - final_track)), 4) AS crosswind
FROM ${analytical}
JOIN (
    SELECT airport, approach_id, last(true_track ORDER BY point_no) AS final_track
    FROM ${approach_rows}
    WHERE NOT on_ground
    GROUP BY ALL
) USING (airport, approach_id)
