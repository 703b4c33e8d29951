SELECT DISTINCT airport FROM ${dedup_weather}
