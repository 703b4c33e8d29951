"""Weather completeness and consistency checks, and imputation of missing readings.

Hourly weather has one row per airport and hour, so a window partitioned by airport grows only with
the date range. The observation archive grows with every poll, so it is always aggregated first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    alias_exprs,
    over,
    struct_of,
)
from shortfinal.functions.measures import (
    HAS_SENTINEL,
    HAS_READING,
    HAS_WEATHER,
    MISSING_SENTINEL,
    null_if_sentinel,
)
from shortfinal.functions.times import HOUR
from shortfinal.operators.groups import with_group_totals
from shortfinal.operators.proximity import join_nearby_airports
from shortfinal.operators.snapshots import flatten_weather, parse_weather
from shortfinal.operators.weather import (
    WEATHER_KEY,
    coverage_percent,
    filter_valid_observations,
    with_landing_weather,
    with_weather_time,
)
from shortfinal.schemas import MEASURES

SMOOTH_MEASURES = ("temperatura", "humidade", "pressao", "intensidadevento")

_ON_THE_HOUR = f"unix_seconds(weather_time) % {HOUR} = 0"
_HOUR_NO = f"unix_seconds(weather_time) div {HOUR}"


def profile_weather_load(observations: DataFrame) -> DataFrame:
    """Count each airport's observations by outcome: missing, invalid time, duplicate or kept."""
    key_stats = observations.groupBy("airport", "time_key").agg(
        *alias_exprs(
            observations="count(*)",
            present="count(observation)",
            first="min_by(observation, file_name) FILTER (WHERE observation IS NOT NULL)",
        )
    )
    key_stats = with_weather_time(key_stats).selectExpr(
        "*", "first.*", "present > 0 AND weather_time IS NOT NULL AS is_kept"
    )
    return key_stats.groupBy("airport").agg(
        *alias_exprs(
            observations="sum(observations)",
            missing="sum(observations - present)",
            bad_time="sum(IF(weather_time IS NULL, present, 0))",
            repeated="sum(IF(is_kept, present - 1, 0))",
            kept="count_if(is_kept)",
            kept_with_marker=f"count_if(is_kept AND {HAS_SENTINEL})",
            first_time="min(weather_time) FILTER (WHERE is_kept)",
            last_time="max(weather_time) FILTER (WHERE is_kept)",
        )
    )


def compute_coverage_by_airport(
    approaches: DataFrame, weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count each airport's approaches matched to weather, and the unmatched ones by reason."""
    weather_flags = weather.selectExpr(*WEATHER_KEY, f"{HAS_WEATHER} AS has_weather")
    count_exprs = {
        "approaches": "count(*)",
        "matched": "count_if(has_weather)",
        "unmatched": "count_if(has_weather IS NOT TRUE)",
        "no_reading": "count_if(has_weather IS NULL)",
        "empty_reading": "count_if(NOT has_weather)",
    }
    counts = (
        with_landing_weather(approaches, weather_flags)
        .groupBy("airport")
        .agg(*alias_exprs(**count_exprs))
    )
    return airports.join(counts, "airport", "left").selectExpr(
        "airport",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        f"{coverage_percent('matched', 'approaches')} AS coverage_percent",
    )


def find_revisions(observations: DataFrame) -> DataFrame:
    """Find measures revised between polls, per airport and hour, with the first and last value."""
    valid_df = filter_valid_observations(observations).select(
        *WEATHER_KEY, "file_name", "observation"
    )
    file_aggs = {
        "first_file": "min(first_file)",
        "last_file": "max(last_file)",
        "files": "sum(files)",
    }
    versions = valid_df.groupBy(*WEATHER_KEY, "observation").agg(
        *alias_exprs(
            first_file="min(file_name)",
            last_file="max(file_name)",
            files="count(DISTINCT file_name)",
        )
    )
    stack_args = ", ".join(f"'{name}', double(observation.{name})" for name in MEASURES)
    group_keys = [*WEATHER_KEY, "measure"]
    values = (
        versions.selectExpr(
            "*", f"stack({len(MEASURES)}, {stack_args}) AS (measure, value)"
        )
        .groupBy(*group_keys, "value")
        .agg(*alias_exprs(**file_aggs))
    )
    values = with_group_totals(
        checkpoint(values), group_keys, ["value"], opening_file="min(first_file)"
    )
    summary = values.groupBy(*group_keys).agg(
        *alias_exprs(
            versions="count(*)",
            files="sum(files)",
            first_reading="min_by(value, first_file)",
            last_reading="max_by(value, last_file)",
            changed_in="min(first_file) FILTER (WHERE first_file > opening_file)",
        )
    )
    return summary.filter("versions > 1")


def find_outages(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Find each airport's consecutive whole hours with no valid reading in the data's time range.

    Outages are computed as gaps between usable hours, which avoids building an hourly grid. A
    synthetic usable hour just before the time range starts each airport's first run.
    """
    weather = checkpoint(weather.selectExpr(*WEATHER_KEY, f"{HAS_READING} AS usable"))
    epoch_hours = f"unix_seconds(weather_time) / {HOUR}"
    hour_before_start = weather.selectExpr(f"ceil(min({epoch_hours})) - 1").scalar()
    hour_after_end = weather.selectExpr(f"floor(max({epoch_hours})) + 1").scalar()
    hours = (
        weather.filter(_ON_THE_HOUR)
        .join(broadcast_if_small(airports), "airport", "left_semi")
        .selectExpr("airport", f"{_HOUR_NO} AS hour", "usable")
        .union(
            airports.withColumn("hour", hour_before_start).selectExpr(
                "airport", "hour", "true"
            )
        )
    )
    hours = with_expr_columns(
        hours,
        run=f"count_if(usable) {over(['airport'], ['hour'], FRAME_TO_CURRENT_ROW)}",
    )
    runs = hours.groupBy("airport", "run").agg(
        *alias_exprs(start="min(hour) + 1", reported="count_if(NOT usable)")
    )
    runs = with_expr_columns(runs, stop=f"lead(start - 1) {over(['airport'], ['run'])}")
    runs = with_expr_columns(
        runs.withColumn("after", hour_after_end), stop="coalesce(stop, after)"
    )
    return runs.filter("stop > start").selectExpr(
        "airport",
        f"timestamp_seconds(start * {HOUR}) AS first_hour",
        f"timestamp_seconds((stop - 1) * {HOUR}) AS last_hour",
        "stop - start AS hours",
        "stop - start - reported AS absent_hours",
    )


def fill_gaps(
    weather: DataFrame,
    measures: Sequence[str] = SMOOTH_MEASURES,
    max_span_hours: int = 6,
) -> DataFrame:
    """Resample each measure to a complete hourly grid, linearly interpolating short gaps.

    ``origin`` marks each ``reading`` as observed, interpolated or missing.
    """
    airport_window = over(["airport"])
    hours = with_expr_columns(weather.filter(_ON_THE_HOUR), hour=_HOUR_NO)
    hours = with_expr_columns(
        hours,
        is_end=f"hour IN (min(hour) {airport_window}, max(hour) {airport_window})",
    )
    stack_args = ", ".join(
        f"'{name}', double({null_if_sentinel(name)})" for name in measures
    )
    endpoints = hours.selectExpr(
        "airport",
        "hour",
        "is_end",
        f"stack({len(measures)}, {stack_args}) AS (measure, value)",
    ).filter("value IS NOT NULL OR is_end")

    measure_window = over(["airport", "measure"], ["hour"])
    intervals = with_expr_columns(
        endpoints,
        span=f"coalesce(lead(hour) {measure_window} - hour, 1)",
        rise=f"lead(value) {measure_window} - value",
    )
    grid = with_expr_columns(intervals, step="explode(sequence(0L, span - 1))")
    can_interpolate = f"span <= {max_span_hours} AND rise IS NOT NULL"
    return grid.selectExpr(
        "airport",
        f"timestamp_seconds((hour + step) * {HOUR}) AS weather_time",
        "measure",
        f"""CASE WHEN step = 0 THEN value
                 WHEN {can_interpolate} THEN round(value + rise * step / span, 6) END AS reading""",
        f"""CASE WHEN step = 0 AND value IS NOT NULL THEN 'observed'
                 WHEN {can_interpolate} THEN 'interpolated' ELSE 'missing' END AS origin""",
    )


def get_nearest_station_weather(
    responses: DataFrame, airports: DataFrame, stations: DataFrame, max_km: float = 50.0
) -> DataFrame:
    """Return weather per airport and time from the nearest station with temperature and wind.

    Only a station's first observation for each hour is used; later corrections are ignored.
    """
    observations = filter_valid_observations(
        flatten_weather(parse_weather(responses), "station_id")
    )
    first_observations = observations.groupBy("station_id", "weather_time").agg(
        *alias_exprs(
            observation="min_by(observation, struct(captured_at, response_id))"
        )
    )
    usable_observations = first_observations.filter(
        f"observation.temperatura != {MISSING_SENTINEL} "
        f"AND observation.intensidadevento != {MISSING_SENTINEL}"
    )
    assigned_stations = broadcast_if_small(airports).selectExpr(
        "airport", "station_id AS own_station"
    )
    nearby_stations = checkpoint(
        join_nearby_airports(stations, airports, max_km).join(
            assigned_stations, "airport"
        )
    )
    candidate_struct = struct_of(
        [
            "station_id",
            "distance_km",
            "station_id <=> own_station AS is_own",
            "observation.*",
        ]
    )
    return (
        usable_observations.join(broadcast_if_small(nearby_stations), "station_id")
        .groupBy(*WEATHER_KEY)
        .agg(
            *alias_exprs(
                nearest=f"min_by({candidate_struct}, struct(distance_km, station_id))"
            )
        )
        .selectExpr(*WEATHER_KEY, "nearest.*")
    )
