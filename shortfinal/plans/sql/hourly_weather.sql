SELECT *, ${any_measure} AS has_weather FROM ${dedup_weather}
