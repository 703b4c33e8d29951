"""Reports covering the full pipeline, from states to approaches joined with weather."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shortfinal.analytics.trajectories import DISRUPTION_COLUMNS, with_disruptions
from shortfinal.cluster import checkpoint, spread
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    bigint_array_literal,
    alias_exprs,
)
from shortfinal.functions.geodesy import VALID_POSITION
from shortfinal.functions.measures import HAS_READING, HAS_WEATHER, null_if_sentinel
from shortfinal.functions.times import utc_date
from shortfinal.operators.approaches import (
    APPROACH,
    approach_points,
    split_into_pieces,
    mark_events,
    build_marked_pieces,
)
from shortfinal.operators.proximity import (
    airborne_positions,
    join_nearby_airports,
    with_candidate_airports,
)
from shortfinal.operators.tracks import SESSION, TRACK, is_landing, track_points
from shortfinal.operators.weather import WEATHER_KEY, with_landing_weather
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds

STAGES = (
    "states",
    "positioned",
    "nearby",
    "tracked",
    "sessions",
    "transitions",
    "approaches",
    "points",
    "weather",
    "matched",
)

# The columns of the two report views: approaches with their weather, and landing events.
APPROACH_VIEW = (
    "approach_id",
    "callsign",
    "landing_datetime",
    "weather_time",
    "duration_seconds",
    "last_airborne_velocity",
    "mean_vertical_rate",
    "temperatura",
    "intensidadeventokm",
    "iddireccvento",
    "precacumulada",
    "humidade",
    "pressao",
)
LANDING_VIEW = (
    "icao24",
    "callsign",
    "session",
    "snapshot_time",
    "distance_km",
    "baro_altitude",
    "velocity",
)


def preview_approaches(
    approaches_with_weather: DataFrame, num_rows: int = 20
) -> DataFrame:
    """Return one airport's first approaches with their weather, using the report view columns."""
    return (
        approaches_with_weather.selectExpr(*APPROACH_VIEW)
        .orderBy("approach_id")
        .limit(num_rows)
    )


def count_rows_by_stage(
    states: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return row counts after each stage as ``airport, stage, total``, for reconciling a run."""
    candidates = with_candidate_airports(states, airports, limits.approach_km, "true")
    state_aggs = alias_exprs(
        states="count_if(is_first)",
        positioned=f"count_if(is_first AND {VALID_POSITION})",
        nearby=f"count_if(distance_km <= {double(limits.approach_km)})",
    )
    state_counts = checkpoint(candidates.groupBy("airport").agg(*state_aggs))
    overall_counts = state_counts.selectExpr(
        "struct(sum(states) AS states, sum(positioned) AS positioned)"
    )

    landing_condition = is_landing(limits)
    pieces = build_marked_pieces(
        track_points(states, airports, limits),
        limits,
        transitions=f"count_if({landing_condition})",
        opens_slice="min(place) = 1",
    )
    sessions = pieces.groupBy(*SESSION, "event_time").agg(
        *alias_exprs(
            tracked="sum(points)",
            transitions=f"sum(transitions) + count_if(opens_slice AND {landing_condition})",
            points="sum(points) FILTER (WHERE last_time <= event_time)",
            landing_time="coalesce(min(landing_time), min(first_time))",
        )
    )
    weather_flags = weather.selectExpr(*WEATHER_KEY, f"{HAS_WEATHER} AS has_weather")
    session_aggs = {
        "tracked": "sum(tracked)",
        "sessions": "count(*)",
        "transitions": "sum(transitions)",
        "approaches": "count(event_time)",
        "points": "sum(points)",
        "matched": "count_if(event_time IS NOT NULL AND has_weather)",
    }
    totals = airports.withColumn("overall", overall_counts.scalar()).selectExpr(
        "airport", "overall.*"
    )
    for df, agg_exprs in (
        (state_counts, {"nearby": "sum(nearby)"}),
        (with_landing_weather(sessions, weather_flags), session_aggs),
        (weather, {"weather": "count(*)"}),
    ):
        totals = totals.join(
            df.groupBy("airport").agg(*alias_exprs(**agg_exprs)), "airport", "left"
        )
    return totals.unpivot("airport", list(STAGES), "stage", "total").fillna(0)


def build_daily_report(
    states: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarise traffic, approaches, disruptions and weather per airport for each polled date."""

    def aggregate_daily(
        df: DataFrame, epoch_seconds_expr: str, **agg_exprs: str
    ) -> DataFrame:
        by_day = df.groupBy(
            "airport", *alias_exprs(utc_date=utc_date(epoch_seconds_expr))
        )
        return by_day.agg(*alias_exprs(**agg_exprs))

    daily_traffic = aggregate_daily(
        join_nearby_airports(airborne_positions(states), airports, limits.approach_km),
        "snapshot_time",
        airborne_records="count(*)",
    )
    points = approach_points(track_points(states, airports, limits), limits)
    points = checkpoint(points.selectExpr(*APPROACH, *DISRUPTION_COLUMNS))
    approaches = points.groupBy(*APPROACH).agg(
        *alias_exprs(landing_time="min(snapshot_time) FILTER (WHERE on_ground)")
    )
    daily_arrivals = aggregate_daily(
        with_disruptions(approaches, points),
        "landing_time",
        approaches="count(*)",
        went_around="count_if(went_around)",
        held="count_if(held)",
    )
    daily_weather = aggregate_daily(
        weather,
        "unix_seconds(weather_time)",
        weather_hours=f"count_if({HAS_READING})",
        mean_temperature=f"avg({null_if_sentinel('temperatura')})",
        max_wind=f"max({null_if_sentinel('intensidadeventokm')})",
        total_rain=f"sum({null_if_sentinel('precacumulada')})",
    )

    dates = states.selectExpr(f"{utc_date('snapshot_time')} AS utc_date").distinct()
    report = airports.withColumn(
        "dates", dates.selectExpr("collect_list(utc_date)").scalar()
    )
    report = report.selectExpr("airport", "explode(dates) AS utc_date")
    for daily_metrics in (daily_traffic, daily_arrivals, daily_weather):
        report = report.join(daily_metrics, ["airport", "utc_date"], "left")
    return report.fillna(
        0, ["airborne_records", "approaches", "went_around", "held", "weather_hours"]
    )


def sweep_thresholds(
    states: DataFrame,
    airports: DataFrame,
    approach_radii_km: Sequence[int] = (20, 40),
    landing_radii_km: Sequence[int] = (1, 10, 20),
    gaps_seconds: Sequence[int] = (900, 3600, 7200),
) -> DataFrame:
    """Count sessions and approaches per airport for every combination of the three thresholds.

    States are read once and shuffled once per approach radius. They are split into pieces valid for
    every gap and landing radius, so only the pieces need to be exploded over those two thresholds.
    """
    base_limits = replace(
        DEFAULT_THRESHOLDS,
        approach_km=max(approach_radii_km),
        landing_km=max(landing_radii_km),
        gap_seconds=min(gaps_seconds),
    )

    def explode_approach_radii(df: DataFrame) -> DataFrame:
        return with_expr_columns(
            df, approach_km=f"explode({bigint_array_literal(approach_radii_km)})"
        )

    def explode_landing_radii_and_gaps(df: DataFrame) -> DataFrame:
        df = with_expr_columns(
            df, landing_km=f"explode({bigint_array_literal(landing_radii_km)})"
        )
        return with_expr_columns(
            df, gap_seconds=f"explode({bigint_array_literal(gaps_seconds)})"
        )

    points = explode_approach_radii(track_points(states, airports, base_limits)).filter(
        "distance_km <= approach_km"
    )
    track_keys = [*TRACK, "approach_km"]
    pieces = spread(
        split_into_pieces(
            points, base_limits, landing_radii_km, track_keys
        ).repartition(*track_keys),
        track_keys,
    )
    variant_keys = [*track_keys, "landing_km", "gap_seconds"]
    marked_pieces = mark_events(
        explode_landing_radii_and_gaps(pieces),
        "gap_seconds",
        "landing_km",
        variant_keys,
    )
    sessions = marked_pieces.groupBy(*variant_keys, "session", "event_time").agg(
        *alias_exprs(
            points="sum(points) FILTER (WHERE last_time <= event_time)",
            duration="min(landing_time) - min(first_time)",
        )
    )
    grid_keys = ["airport", "approach_km", "landing_km", "gap_seconds"]
    totals = sessions.groupBy(*grid_keys).agg(
        *alias_exprs(
            sessions="count(*)",
            approaches="count(event_time)",
            points="sum(points)",
            mean_duration="avg(duration) FILTER (WHERE event_time IS NOT NULL)",
        )
    )
    grid = explode_landing_radii_and_gaps(
        explode_approach_radii(airports.select("airport"))
    )
    return grid.join(totals, grid_keys, "left").fillna(
        0, ["sessions", "approaches", "points"]
    )
