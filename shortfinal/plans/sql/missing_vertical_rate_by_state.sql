SELECT count(*) FILTER (on_ground) AS missing_vertical_rate_on_ground,
       count(*) FILTER (NOT on_ground) AS missing_vertical_rate_airborne
FROM aircraft_states
WHERE vertical_rate IS NULL
