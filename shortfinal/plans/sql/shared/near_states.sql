SELECT * FROM (
    SELECT s.*, a.airport, a.latitude AS airport_latitude,
           ${geodesic_km(s.latitude, s.longitude, a.latitude, a.longitude)} AS distance_km
    FROM ${positioned_states} s JOIN airports a ON abs(s.latitude - a.latitude) < 0.4
)
WHERE distance_km <= 40
