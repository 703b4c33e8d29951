WITH RECURSIVE standing AS (
    SELECT *, floor(latitude * 1024)::BIGINT AS y, floor(longitude * 1024)::BIGINT AS x
    FROM ${positioned_states}
    WHERE on_ground AND velocity BETWEEN 0 AND 1 AND icao24 IS NOT NULL
),
active AS (SELECT y, x FROM standing GROUP BY ALL HAVING count(DISTINCT icao24) >= 2),
reached(y, x, origin) AS (
    SELECT y, x, [y, x] FROM active
    UNION
    SELECT a.y, a.x, origin
    FROM reached r JOIN active a ON abs(a.y - r.y) <= 1 AND abs(a.x - r.x) <= 1
)
SELECT root[1] AS lat_cell, root[2] AS lon_cell, count(DISTINCT (y, x)) AS cells,
       count(*) AS records, count(DISTINCT icao24) AS aircraft,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM standing JOIN (SELECT y, x, min(origin) AS root FROM reached GROUP BY ALL) USING (y, x)
GROUP BY root
