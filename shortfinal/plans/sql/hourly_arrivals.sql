WITH landed AS (
    SELECT airport, approach_id, ${utc_hour(landing_time)} AS hour_start FROM ${approaches}
),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM landed
),
series AS (
    SELECT airport, hour_start, count(approach_id) AS arrivals
    FROM airports JOIN hours ON true LEFT JOIN landed USING (airport, hour_start)
    GROUP BY ALL
)
SELECT *,
       (sum(arrivals) OVER (PARTITION BY airport ORDER BY hour_start ROWS 23 PRECEDING))::BIGINT
           AS arrivals_24h,
       arrivals > 0 AND row_number() OVER (
           PARTITION BY airport, hour_start::DATE ORDER BY arrivals DESC, hour_start
       ) = 1 AS is_daily_peak
FROM series
