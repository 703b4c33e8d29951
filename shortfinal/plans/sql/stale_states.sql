SELECT icao24, count(*) AS states, count(*) - count(age) AS unknown_age,
       count(*) FILTER (age < 0) AS future, count(*) FILTER (age > 60) AS stale,
       max(age) FILTER (age >= 0) AS max_age, avg(age) FILTER (age >= 0) AS mean_age,
       max(snapshot_time) FILTER (age > 60) AS last_stale_time
FROM (SELECT *, snapshot_time - last_contact AS age FROM aircraft_states)
WHERE icao24 IS NOT NULL
GROUP BY ALL
