SELECT count(*) - count(observation) AS missing_observations FROM weather_observations
