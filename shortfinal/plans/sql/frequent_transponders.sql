SELECT airport, icao24, count(*) AS estimated_records,
       (sum(count(*)) OVER (PARTITION BY airport))::BIGINT AS airport_records
FROM ${near_states}
WHERE icao24 IS NOT NULL
GROUP BY airport, icao24
QUALIFY 100 * estimated_records >= airport_records
