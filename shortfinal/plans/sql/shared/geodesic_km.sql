-- Vincenty's inverse formula on WGS-84. Arguments: latitude and longitude of two positions.
WITH RECURSIVE
ends AS (
    SELECT 1 / 298.257223563e0 AS flat, radians($4 - $2) AS span,
           atan((1 - flat) * tan(radians($1))) AS u, atan((1 - flat) * tan(radians($3))) AS v
),
iterations(iteration, omega, arc, cos2, mid) AS (
    SELECT 0, span, 0e0, 0e0, 0e0 FROM ends
    UNION ALL
    SELECT iteration + 1,
           span + (1 - k) * flat * sin_az
                * (sigma + k * sin(sigma) * (m + k * cos(sigma) * (2 * m * m - 1))),
           sigma, cos2_az, m
    FROM (
        SELECT *,
               atan2(sqrt((cos(v) * sin(omega)) ^ 2
                          + (cos(u) * sin(v) - sin(u) * cos(v) * cos(omega)) ^ 2),
                     sin(u) * sin(v) + cos(u) * cos(v) * cos(omega)) AS sigma,
               coalesce(cos(u) * cos(v) * sin(omega) / nullif(sin(sigma), 0), 0) AS sin_az,
               1 - sin_az ^ 2 AS cos2_az,
               coalesce(cos(sigma) - 2 * sin(u) * sin(v) / nullif(cos2_az, 0), 0) AS m,
               flat / 16 * cos2_az * (4 + flat * (4 - 3 * cos2_az)) AS k
        FROM iterations, ends
        WHERE iteration < 8
    )
)
SELECT 6356.752314245179 * (1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))))
       * (arc - b * sin(arc) * (mid + b / 4 * (cos(arc) * (2 * mid ^ 2 - 1)
                - b / 6 * mid * (4 * sin(arc) ^ 2 - 3) * (4 * mid ^ 2 - 3))))
FROM (
    SELECT *, 0.006739496742276434 * cos2 AS u2,
           u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) AS b
    FROM iterations
    WHERE iteration = 8
)
