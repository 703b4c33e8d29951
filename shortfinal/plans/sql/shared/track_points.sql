SELECT * REPLACE (${stripped(callsign)} AS callsign)
FROM ${near_states}
WHERE icao24 IS NOT NULL AND callsign IS NOT NULL
