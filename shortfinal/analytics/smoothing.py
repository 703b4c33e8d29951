"""Smooth and resample approach trajectories, and estimate touchdown times between polls.

1. Drop duplicate polls, stale positions and spikes in position or altitude.
2. Average each remaining fix with dead-reckoning estimates from its two neighbours, weighted by
   inverse variance. During turns these estimates get almost no weight.
3. Sample a cubic Hermite spline through the fixes at a fixed interval, using the reported
   velocities as tangents. This preserves turns that linear interpolation would cut.

The nearest valid neighbour of a fix can be arbitrarily far away, so every step uses a window over
the whole approach. Points are first deduplicated to one fix per poll time, before any shuffle.
This limits an approach to one row per second, regardless of how many vehicles share its track.
"""

from pyspark.sql import DataFrame

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    alias_exprs,
    over,
)
from shortfinal.functions.geodesy import KM_PER_DEGREE, plane_x, plane_y
from shortfinal.operators.approaches import APPROACH
from shortfinal.operators.proximity import with_airport_position

MAX_CONTACT_AGE = 25
MAX_SPEED = 350.0
MAX_CLIMB_RATE = 40.0
ALTITUDE_RANGE = (-500.0, 16000.0)

# Typical measurement errors for position (km) and velocity (km/s).
POSITION_NOISE_KM = 0.03
VELOCITY_NOISE = 0.001

# Longer gaps use linear interpolation because the endpoint velocities predict the path poorly.
MAX_CURVED_SECONDS = 120

_APPROACH_WINDOW = over(APPROACH, ["t"])


def smooth_tracks(
    points: DataFrame, airports: DataFrame, step_seconds: int = 10
) -> DataFrame:
    """Smooth and resample ``approach_points`` every ``step_seconds``, aligned to the event time.

    ``origin`` is ``fix`` at a retained poll, ``interpolated`` within a short gap and
    ``bridged`` within a long gap. ``touchdown_time`` is in fractional epoch seconds.
    """
    fixes = checkpoint(
        _deduplicate_and_project_fixes(with_airport_position(points, airports))
    )
    elevations = fixes.groupBy("airport").agg(
        *alias_exprs(
            elevation="coalesce(percentile_approx(IF(on_ground, altitude, NULL), 0.5), 0)"
        )
    )
    fixes = fixes.join(broadcast_if_small(checkpoint(elevations)), "airport")

    imputed = with_expr_columns(
        fixes, altitude="IF(t = event_time, coalesce(altitude, elevation), altitude)"
    )
    cleaned = _interpolate_missing(
        _drop_spikes(_drop_stale_fixes(imputed)), "altitude", "speed"
    )
    samples = _resample(_denoise(cleaned), step_seconds)
    return samples.join(_estimate_touchdowns(fixes), list(APPROACH))


def _deduplicate_and_project_fixes(points: DataFrame) -> DataFrame:
    """Keep the first row per poll, project it to planar km and set out-of-range values to null."""
    min_altitude, max_altitude = map(double, ALTITUDE_RANGE)
    column_exprs = {
        "x": plane_x("longitude", "airport_latitude"),
        "y": plane_y("latitude"),
        "on_ground": "on_ground",
        "altitude": f"IF(baro_altitude BETWEEN {min_altitude} AND {max_altitude}, baro_altitude, NULL)",
        "speed": f"IF(velocity BETWEEN 0 AND {double(MAX_SPEED)}, velocity, NULL)",
        "heading": "radians(true_track)",
        "vertical_rate": "vertical_rate",
        "stale": f"coalesce(snapshot_time - last_contact > {MAX_CONTACT_AGE}, false)",
    }
    by_poll = points.groupBy(
        *APPROACH, "airport_latitude", "event_time", *alias_exprs(t="snapshot_time")
    )
    first_row_aggs = {
        name: f"min_by({expr}, point_no)" for name, expr in column_exprs.items()
    }
    return by_poll.agg(
        *alias_exprs(any_airborne="bool_or(NOT on_ground)", **first_row_aggs)
    )


def _drop_stale_fixes(fixes: DataFrame) -> DataFrame:
    is_repeated_position = f"x = lag(x) {_APPROACH_WINDOW} AND y = lag(y) {_APPROACH_WINDOW} AND NOT on_ground"
    flagged = with_expr_columns(
        fixes, frozen=f"stale OR coalesce({is_repeated_position}, false)"
    )
    return flagged.filter("t = event_time OR NOT frozen")


def _step_speed(window_func: str) -> str:
    """Return SQL for the implied speed in m/s to the previous (lag) or next (lead) fix."""
    dx, dy, dt = (
        f"({window_func}({name}) {_APPROACH_WINDOW} - {name})" for name in "xyt"
    )
    return f"1000 * hypot({dx}, {dy}) / abs({dt})"


def _drop_spikes(fixes: DataFrame) -> DataFrame:
    """Drop position outliers and set altitude spikes to null.

    Fixes with an implausible implied speed to both neighbours are dropped first. The first fix
    is then checked against the second.
    """
    speed_limit = f"least(1.5 * speed + 50, {double(MAX_SPEED)})"
    inbound_too_fast, outbound_too_fast = (
        f"{_step_speed(window_func)} > {speed_limit}" for window_func in ("lag", "lead")
    )
    for is_outlier in (
        f"{inbound_too_fast} AND {outbound_too_fast}",
        f"lag(t) {_APPROACH_WINDOW} IS NULL AND {outbound_too_fast}",
    ):
        fixes = with_expr_columns(fixes, stray=is_outlier).filter("stray IS NOT TRUE")

    def vertical_rate_expr(neighbour: str) -> str:
        return f"abs((altitude - {neighbour}.value) / (t - {neighbour}.t))"

    is_altitude_spike = f"least({vertical_rate_expr('before')}, {vertical_rate_expr('after')}) > {double(MAX_CLIMB_RATE)}"
    return with_expr_columns(
        _with_nearest_non_null(fixes, "altitude"),
        altitude=f"IF({is_altitude_spike}, NULL, altitude)",
    )


def _with_nearest_non_null(fixes: DataFrame, column: str) -> DataFrame:
    """Add ``before`` and ``after`` structs with the nearest non-null values and their times."""
    observation = f"IF({column} IS NULL, NULL, struct(t, {column} AS value))"
    return with_expr_columns(
        fixes,
        before=f"lag({observation}) IGNORE NULLS {_APPROACH_WINDOW}",
        after=f"lead({observation}) IGNORE NULLS {_APPROACH_WINDOW}",
    )


def _interpolate_missing(fixes: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls by linear interpolation over time, using the nearest value at either end."""
    interpolated = "before.value + (after.value - before.value) * (t - before.t) / (after.t - before.t)"
    for column in columns:
        fill_expr = f"coalesce({column}, {interpolated}, before.value, after.value)"
        fixes = with_expr_columns(
            _with_nearest_non_null(fixes, column), **{column: fill_expr}
        )
    return fixes


def _denoise(fixes: DataFrame) -> DataFrame:
    """Average positions with neighbours' dead-reckoning estimates, weighted by inverse variance."""
    with_velocity = with_expr_columns(
        fixes, vx="speed * sin(heading) / 1000", vy="speed * cos(heading) / 1000"
    )
    state = "struct(t, x, y, vx, vy)"
    with_neighbours = with_expr_columns(
        with_velocity,
        before=f"lag({state}) {_APPROACH_WINDOW}",
        after=f"lead({state}) {_APPROACH_WINDOW}",
    )

    def weight_expr(neighbour: str) -> str:
        velocity_error = f"{double(VELOCITY_NOISE)} + hypot(vx - {neighbour}.vx, vy - {neighbour}.vy) / 2"
        drift = (
            f"({velocity_error}) * (t - {neighbour}.t) / {double(POSITION_NOISE_KM)}"
        )
        return f"coalesce(1 / (1 + pow({drift}, 2)), 0)"

    def smooth_coordinate(axis: str) -> str:
        weighted_residuals = (
            f"{neighbour}_weight * coalesce({neighbour}.{axis} - {axis} "
            f"+ (v{axis} + {neighbour}.v{axis}) / 2 * (t - {neighbour}.t), 0)"
            for neighbour in ("before", "after")
        )
        correction = (
            f"({' + '.join(weighted_residuals)}) / (1 + before_weight + after_weight)"
        )
        max_correction = double(3 * POSITION_NOISE_KM)
        return f"{axis} + least(greatest({correction}, -{max_correction}), {max_correction})"

    weighted = with_expr_columns(
        with_neighbours,
        before_weight=weight_expr("before"),
        after_weight=weight_expr("after"),
    )
    return with_expr_columns(
        weighted, x=smooth_coordinate("x"), y=smooth_coordinate("y")
    )


def _resample(fixes: DataFrame, step_seconds: int) -> DataFrame:
    """Generate evenly spaced samples from each fix (inclusive) to the next (exclusive)."""
    state = "struct(t, x, y, vx, vy, altitude, speed)"
    intervals = with_expr_columns(
        fixes,
        after=f"coalesce(lead({state}) {_APPROACH_WINDOW}, {state})",
        first_tick=f"t + pmod(event_time - t, {step_seconds})",
    )
    intervals = with_expr_columns(intervals, span="greatest(after.t - t, 1)").filter(
        "first_tick < t + span"
    )
    samples = with_expr_columns(
        intervals, tick=f"explode(sequence(first_tick, t + span - 1, {step_seconds}))"
    )
    samples = with_expr_columns(samples, u="(tick - t) / span")

    def interpolate_linear(column: str) -> str:
        return f"({column} + u * (after.{column} - {column}))"

    def interpolate_hermite(axis: str) -> str:
        chord = f"(after.{axis} - {axis})"
        tangent_term = f"(1 - u) * (v{axis} * span - {chord}) - u * (after.v{axis} * span - {chord})"
        cubic_correction = (
            f"IF(span <= {MAX_CURVED_SECONDS}, u * (1 - u) * ({tangent_term}), NULL)"
        )
        return f"({interpolate_linear(axis)} + coalesce({cubic_correction}, 0)) / {double(KM_PER_DEGREE)}"

    return samples.selectExpr(
        *APPROACH,
        "tick AS sample_time",
        "event_time - tick AS seconds_to_event",
        f"{interpolate_hermite('y')} AS latitude",
        f"{interpolate_hermite('x')} / cos(radians(airport_latitude)) AS longitude",
        f"{interpolate_linear('altitude')} AS baro_altitude",
        f"{interpolate_linear('speed')} AS velocity",
        f"""CASE WHEN tick = t THEN 'fix'
                 WHEN span <= {MAX_CURVED_SECONDS} THEN 'interpolated'
                 ELSE 'bridged' END AS origin""",
    )


def _estimate_touchdowns(fixes: DataFrame) -> DataFrame:
    """Estimate touchdown time by extrapolating the last measured descent to airport elevation.

    The estimate is clamped between the last airborne poll and the event time. If no descent was
    measured, it falls back to their midpoint.
    """
    is_descending = (
        "NOT on_ground AND NOT stale AND vertical_rate < -0.5 AND altitude IS NOT NULL"
    )
    extrapolated_time = "t + try_divide(altitude - elevation, -vertical_rate)"
    approach_times = fixes.groupBy(*APPROACH, "event_time").agg(
        *alias_exprs(
            last_flying="max(t) FILTER (WHERE any_airborne)",
            projected=f"max_by({extrapolated_time}, t) FILTER (WHERE {is_descending})",
        )
    )
    estimate = "coalesce(projected, (last_flying + event_time) / 2)"
    return approach_times.selectExpr(
        *APPROACH,
        f"least(greatest({estimate}, last_flying), event_time) AS touchdown_time",
    )
