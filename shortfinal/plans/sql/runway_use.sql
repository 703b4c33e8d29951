WITH hours AS (
    SELECT airport, weather_time AS hour_start, count(*) AS landings,
           count(*) FILTER (headwind < -2.5) AS tailwind_landings,
           avg(sin(radians(final_track))) AS east, avg(cos(radians(final_track))) AS north
    FROM ${landing_wind} JOIN ${analytical} USING (airport, approach_id)
    WHERE final_track IS NOT NULL
    GROUP BY ALL
),
directions AS (
    SELECT * EXCLUDE (east, north), round(sqrt(east ^ 2 + north ^ 2), 6) AS agreement,
           CASE WHEN agreement >= 0.5
                THEN (floor(round(degrees(atan2(east, north)), 6) + 0.5)::BIGINT + 360) % 360
           END AS direction
    FROM hours
)
SELECT *, coalesce(
           abs(direction - lag(direction IGNORE NULLS) OVER hourly) BETWEEN 91 AND 269, false
       ) AS reversed
FROM directions
WINDOW hourly AS (PARTITION BY airport ORDER BY hour_start)
