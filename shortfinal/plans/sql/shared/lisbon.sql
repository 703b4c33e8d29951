SELECT 'LIS' AS airport, 38.7742e0 AS latitude, -9.1342e0 AS longitude
