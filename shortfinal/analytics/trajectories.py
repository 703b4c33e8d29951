"""Approach trajectory analysis based on ``approach_points``.

An approach usually has a few dozen points, but a vehicle that idles at an airport for weeks before
its ground flag briefly toggles can produce millions. No function assumes that approaches are small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    FRAME_TO_PREVIOUS_ROW,
    with_expr_columns,
    double,
    bigint_array_literal,
    alias_exprs,
)
from shortfinal.functions.geodesy import plane_x, plane_y, short_distance_km, ecef_point
from shortfinal.functions.times import DAY
from shortfinal.operators.approaches import APPROACH
from shortfinal.operators.ordered import MAX, with_lag_lead, with_running_aggregates
from shortfinal.operators.proximity import with_airport_position
from shortfinal.operators.quantiles import exact_percentiles

GATES_KM = (30, 20, 10, 5)
GATE_VALUES = ("seconds_to_event", "latitude", "longitude", "baro_altitude", "velocity")
SHAPE_DIMENSIONS = 2 * len(GATES_KM)

# Columns required for go-around and holding pattern detection.
DISRUPTION_COLUMNS = (
    "point_no",
    "snapshot_time",
    "seconds_to_event",
    "on_ground",
    "distance_km",
    "baro_altitude",
    "vertical_rate",
    "true_track",
)

POINT_SLICE = "point_no div 100000"
PHASE = "CASE WHEN on_ground THEN 'ground' WHEN NOT on_ground THEN 'airborne' ELSE 'unknown' END"


def _filter_airborne(points: DataFrame) -> DataFrame:
    return points.filter("NOT on_ground")


def _with_previous(points: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and add their lagged values as a ``previous`` struct."""
    selected = points.selectExpr(*APPROACH, "point_no", *columns)
    return with_lag_lead(
        selected, APPROACH, POINT_SLICE, ["point_no"], previous=columns
    )


def detect_go_arounds(
    points: DataFrame,
    max_distance_km: float = 5.0,
    max_altitude: float = 300.0,
    min_climb: float = 300.0,
) -> DataFrame:
    """Detect approaches that descended to a low altitude near the runway and then climbed again.

    The climb must appear at two later poll times, so a single altitude outlier cannot trigger
    detection. This is equivalent to checking the second-highest later poll, which is computed
    with two running maxima to avoid comparing points pairwise.
    """
    columns = (
        "point_no",
        "snapshot_time",
        "seconds_to_event",
        "baro_altitude",
        "distance_km",
    )
    is_low = (
        f"distance_km <= {double(max_distance_km)} AND baro_altitude <= {double(max_altitude)} "
        "AND vertical_rate < 0"
    )
    airborne = _filter_airborne(points).filter("baro_altitude IS NOT NULL")
    airborne = checkpoint(
        airborne.selectExpr(*APPROACH, *columns, f"{is_low} AS is_low")
    )
    polls = airborne.groupBy(*APPROACH, "seconds_to_event").agg(
        *alias_exprs(top="max(baro_altitude)")
    )
    slices = [f"seconds_to_event div {DAY}"]
    reverse_time_order = ["seconds_to_event"]
    for running_max_exprs in (
        {"highest": "top"},
        {"second_highest": "IF(highest > top, top, highest)"},
    ):
        polls = with_running_aggregates(
            polls,
            APPROACH,
            slices,
            reverse_time_order,
            MAX,
            FRAME_TO_PREVIOUS_ROW,
            **running_max_exprs,
        )
    go_around_points = (
        airborne.filter("is_low")
        .join(polls, [*APPROACH, "seconds_to_event"])
        .filter(f"second_highest - baro_altitude >= {double(min_climb)}")
    )
    return go_around_points.groupBy(*APPROACH).agg(
        *alias_exprs(
            low_time="min_by(snapshot_time, point_no)",
            low_altitude="min_by(baro_altitude, point_no)",
            low_distance="min_by(distance_km, point_no)",
            extra_seconds="min_by(seconds_to_event, point_no)",
        )
    )


def detect_holding_patterns(
    points: DataFrame, min_distance_km: float = 20.0, min_turn: int = 300
) -> DataFrame:
    """Detect approaches whose net turn beyond ``min_distance_km`` reaches ``min_turn`` degrees."""
    outer_points = _filter_airborne(points).filter(
        f"distance_km > {double(min_distance_km)} AND true_track IS NOT NULL"
    )
    steps = _with_previous(
        with_expr_columns(outer_points, heading="floor(true_track)"),
        "heading",
        "snapshot_time",
    )
    turn_totals = steps.groupBy(*APPROACH).agg(
        *alias_exprs(
            net_turn="sum(pmod(heading - previous.heading + 180, 360) - 180)",
            outer_seconds="max(snapshot_time) - min(snapshot_time)",
        )
    )
    return turn_totals.filter(f"abs(net_turn) >= {min_turn}").selectExpr(
        *APPROACH,
        "net_turn",
        "(abs(net_turn) + 180) div 360 AS circles",
        "outer_seconds",
    )


def with_disruptions(approaches: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``went_around`` and ``held`` flags to a DataFrame with one row per approach.

    ``points`` is read twice.
    """
    for flag, detections in (
        ("went_around", detect_go_arounds(points)),
        ("held", detect_holding_patterns(points)),
    ):
        flags = detections.selectExpr(*APPROACH, f"true AS {flag}")
        approaches = approaches.join(flags, list(APPROACH), "left")
    return approaches.fillna(False, ["went_around", "held"])


def compute_descent_profile(points: DataFrame, band_km: int = 2) -> DataFrame:
    """Compute exact altitude percentiles and median speed per airport and distance band."""
    band_key = ["airport", "band_km"]
    binned = checkpoint(
        _filter_airborne(points).selectExpr(
            *APPROACH,
            f"floor(distance_km / {band_km}) * {band_km} AS band_km",
            "baro_altitude AS altitude",
            "velocity",
        )
    )
    counts = binned.groupBy(*band_key).agg(
        *alias_exprs(points="count(*)", approaches="count(DISTINCT approach_id)")
    )
    unpivoted = binned.unpivot(band_key, ["altitude", "velocity"], "field", "value")
    percentiles = exact_percentiles(
        unpivoted, [*band_key, "field"], "value", p10=0.1, p50=0.5, p90=0.9
    )
    output_percentiles = (
        ("altitude", "p10"),
        ("altitude", "p50"),
        ("altitude", "p90"),
        ("velocity", "p50"),
    )
    pivot_aggs = {
        f"{field}_{p}": f"max({p}) FILTER (WHERE field = '{field}')"
        for field, p in output_percentiles
    }
    return counts.join(
        percentiles.groupBy(*band_key).agg(*alias_exprs(**pivot_aggs)), band_key, "left"
    )


def interpolate_gate_crossings(
    points: DataFrame,
    gates_km: Sequence[int] = GATES_KM,
    value_columns: Sequence[str] = GATE_VALUES,
) -> DataFrame:
    """Interpolate each approach's values at its last inbound crossing of each distance gate."""
    steps = _with_previous(_filter_airborne(points), "distance_km", *value_columns)
    crossings = with_expr_columns(
        steps, gate_km=f"explode({bigint_array_literal(gates_km)})"
    ).filter("previous.distance_km > gate_km AND distance_km <= gate_km")
    crossings = with_expr_columns(
        crossings,
        share="(previous.distance_km - gate_km) / (previous.distance_km - distance_km)",
    )
    last_crossing_aggs = {
        name: f"max_by(previous.{name} + share * ({name} - previous.{name}), point_no)"
        for name in value_columns
    }
    return crossings.groupBy(*APPROACH, "gate_km").agg(
        *alias_exprs(**last_crossing_aggs)
    )


def detect_unstable_approaches(
    points: DataFrame,
    runways: DataFrame,
    gate_km: int = 5,
    max_height: float = 300.0,
    max_speed: float = 75.0,
    max_sink_rate: float = 5.0,
) -> DataFrame:
    """Detect approaches that exceed the height, speed or sink rate limit at the gate.

    ``height`` is relative to the airport's highest runway. Nulls do not count as violations.
    """
    elevations = runways.groupBy("airport").agg(
        *alias_exprs(elevation="max(elevation)")
    )
    crossings = interpolate_gate_crossings(
        points, [gate_km], ["baro_altitude", "velocity", "vertical_rate"]
    )
    gate_metrics = crossings.join(
        broadcast_if_small(elevations), "airport", "left"
    ).selectExpr(
        *APPROACH, "baro_altitude - elevation AS height", "velocity", "vertical_rate"
    )

    def exceeds(value: str, limit: float) -> str:
        # Round so that floating-point interpolation error cannot push a value over its limit.
        return f"coalesce(round({value}, 6) > {double(limit)}, false)"

    return with_expr_columns(
        gate_metrics,
        too_high=exceeds("height", max_height),
        too_fast=exceeds("velocity", max_speed),
        sinking=exceeds("-vertical_rate", max_sink_rate),
    ).filter("too_high OR too_fast OR sinking")


def build_shape_vectors(crossings: DataFrame, airports: DataFrame) -> DataFrame:
    """Build a ``shape`` vector of planar crossing positions (km) per approach crossing all gates."""
    coordinates = ", ".join(
        f"max({coordinate}) FILTER (WHERE gate_km = {gate})"
        for gate in GATES_KM
        for coordinate in (
            plane_y("latitude"),
            plane_x("longitude", "airport_latitude"),
        )
    )
    return (
        with_airport_position(crossings, airports)
        .groupBy(*APPROACH)
        .agg(*alias_exprs(shape=f"array({coordinates})", gates="count(*)"))
        .filter(f"gates = {len(GATES_KM)}")
        .drop("gates")
    )


def compute_path_efficiency(
    points: DataFrame, level_rate_threshold: float = 1.5
) -> DataFrame:
    """Compute the flown distance, direct distance and time in level flight for each approach."""
    ecef_points = with_expr_columns(_filter_airborne(points), point=ecef_point())
    steps = _with_previous(ecef_points, "point", "snapshot_time", "vertical_rate")
    was_level = f"abs(previous.vertical_rate) < {double(level_rate_threshold)}"
    totals = steps.groupBy(*APPROACH).agg(
        *alias_exprs(
            flown_km=f"coalesce(sum({short_distance_km('previous.point', 'point')}), 0)",
            origin="min_by(point, point_no)",
            destination="max_by(point, point_no)",
            airborne_seconds="max(snapshot_time) - min(snapshot_time)",
            level_seconds=f"sum(IF({was_level}, snapshot_time - previous.snapshot_time, 0))",
        )
    )
    # Clamp stretch to at least 1: floating-point error can put a straight path just below it.
    return with_expr_columns(
        totals, direct_km=short_distance_km("origin", "destination")
    ).selectExpr(
        *APPROACH,
        "flown_km",
        "direct_km",
        "IF(direct_km > 0, greatest(flown_km / direct_km, 1), NULL) AS stretch",
        "airborne_seconds",
        "level_seconds",
    )
