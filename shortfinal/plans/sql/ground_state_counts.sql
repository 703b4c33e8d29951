SELECT count(*) FILTER (on_ground) AS on_ground_true,
       count(*) FILTER (NOT on_ground) AS on_ground_false
FROM aircraft_states
