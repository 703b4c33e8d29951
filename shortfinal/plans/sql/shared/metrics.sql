SELECT *, unnest(['duration_seconds', 'last_airborne_velocity', 'mean_vertical_rate']) AS metric,
       unnest([duration_seconds, last_airborne_velocity, mean_vertical_rate]) AS observed
FROM ${analytical}
