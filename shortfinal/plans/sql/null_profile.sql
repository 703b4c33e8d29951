SELECT count(*) - count(latitude) AS missing_latitude,
       count(*) - count(longitude) AS missing_longitude,
       count(*) - count(callsign) AS missing_callsign,
       count(*) - count(velocity) AS missing_velocity,
       count(*) - count(vertical_rate) AS missing_vertical_rate
FROM aircraft_states
