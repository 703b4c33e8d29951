WITH RECURSIVE uses AS (
    SELECT DISTINCT icao24, upper(${stripped(callsign)}) AS service
    FROM aircraft_states
    WHERE icao24 != '000000'
      AND regexp_full_match(${stripped(callsign)}, '[A-Za-z]{3}[0-9][A-Za-z0-9]{0,4}')
),
links AS (SELECT DISTINCT a.icao24, b.icao24 AS other FROM uses a JOIN uses b USING (service)),
reached(icao24, origin) AS (
    SELECT icao24, icao24 FROM uses
    UNION
    SELECT other, origin FROM reached JOIN links USING (icao24) WHERE origin < other
)
SELECT DISTINCT icao24, count(*) OVER (PARTITION BY icao24) AS callsigns, fleet,
       count(DISTINCT icao24) OVER (PARTITION BY fleet) AS fleet_aircraft,
       count(DISTINCT service) OVER (PARTITION BY fleet) AS fleet_callsigns
FROM uses JOIN (SELECT icao24, min(origin) AS fleet FROM reached GROUP BY ALL) USING (icao24)
