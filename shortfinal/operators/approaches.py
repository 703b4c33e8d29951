"""Detect approaches: the part of each session up to its first landing.

The *landing event* is a session's first ground row within the landing radius that directly
follows an airborne row. The approach consists of all session rows at or before the event's time.

``landing_time`` is the time of the approach's first ground row, which precedes the event if the
session began on the ground; ``event_time`` is the time of the event itself. The track key and
``event_time`` form a stable natural key, whereas ``approach_id`` changes when older states arrive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    double,
    alias_exprs,
    over,
)
from shortfinal.functions.times import MINUTE, floor_to
from shortfinal.operators.crowds import is_continuation_shard
from shortfinal.operators.ordered import SUM, with_running_aggregates
from shortfinal.operators.tracks import (
    SESSION,
    TIME_ORDER,
    TRACK,
    aggregate_pieces,
    link_pieces,
    order_slices,
    slice_key,
    with_slice,
)
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds

APPROACH = ("airport", "approach_id")
NATURAL_KEY = (*TRACK, "event_time")
SUMMARY_COLUMNS = (
    "start_time",
    "landing_time",
    "duration_seconds",
    "points",
    "airborne_points",
    "start_distance",
    "min_distance",
    "start_altitude",
    "last_airborne_altitude",
    "start_velocity",
    "last_airborne_velocity",
    "mean_vertical_rate",
)
APPROACH_COLUMNS = ("approach_id", *SESSION, *SUMMARY_COLUMNS)

_TOUCHDOWN_KM = "IF(on_ground AND NOT previous_on_ground, distance_km, NULL)"
_AIRBORNE_ROW = "IF(NOT on_ground, place, NULL)"
_AIRBORNE_PIECE = "IF(airborne_points > 0, piece_no, NULL)"

# Partial aggregates per piece. min_by and max_by skip rows whose ordering value is null but
# keep a null result, so a first or last airborne value is null if it is null on that row.
_ROW_AGGREGATES = {
    "landing_time": "min(IF(on_ground, snapshot_time, NULL))",
    "airborne_points": "count_if(NOT on_ground)",
    "min_distance": "min(distance_km)",
    "start_altitude": f"min_by(baro_altitude, {_AIRBORNE_ROW})",
    "last_airborne_altitude": f"max_by(baro_altitude, {_AIRBORNE_ROW})",
    "start_velocity": f"min_by(velocity, {_AIRBORNE_ROW})",
    "last_airborne_velocity": f"max_by(velocity, {_AIRBORNE_ROW})",
    "rate_sum": "sum(IF(NOT on_ground, vertical_rate, NULL))",
    "rate_count": "count(IF(NOT on_ground, vertical_rate, NULL))",
    "touchdown_km": f"min({_TOUCHDOWN_KM})",
}

# Aggregates that merge consecutive pieces of a session into one.
PIECE_MERGE_AGGREGATES = {
    "first_time": "min(first_time)",
    "last_time": "max(last_time)",
    "points": "sum(points)",
    "on_ground": "min_by(on_ground, piece_no)",
    "distance_km": "min_by(distance_km, piece_no)",
    "last_on_ground": "max_by(last_on_ground, piece_no)",
    "landing_time": "min(landing_time)",
    "airborne_points": "sum(airborne_points)",
    "min_distance": "min(min_distance)",
    "start_altitude": f"min_by(start_altitude, {_AIRBORNE_PIECE})",
    "last_airborne_altitude": f"max_by(last_airborne_altitude, {_AIRBORNE_PIECE})",
    "start_velocity": f"min_by(start_velocity, {_AIRBORNE_PIECE})",
    "last_airborne_velocity": f"max_by(last_airborne_velocity, {_AIRBORNE_PIECE})",
    "rate_sum": "sum(rate_sum)",
    "rate_count": "sum(rate_count)",
    "touchdown_km": "min(touchdown_km)",
}


def split_into_pieces(
    points: DataFrame,
    limits: Thresholds,
    landing_radii: Sequence[float] = (),
    keys: Sequence[str] = TRACK,
    **partial_aggs: str,
) -> DataFrame:
    """Pre-aggregate track points into pieces, split wherever an approach could end.

    Within a slice, the event can only be the first row or the first landing transition. The slice
    is split after those two timestamps, so an approach always consists of whole pieces and the
    rows need not be read again. ``landing_radii`` overrides the radius in ``limits`` to build
    pieces for several radii at once; ``partial_aggs`` are additional aggregate expressions.
    """
    radii = landing_radii or [limits.landing_km]
    is_landing_candidate = f"on_ground AND distance_km <= {double(max(radii))}"
    # A shard can start mid-poll, with rows that share the timestamp of an event in the previous shard.
    candidate_events = [
        f"place = 1 AND ({is_landing_candidate} OR {is_continuation_shard(points)})",
        *(f"{_TOUCHDOWN_KM} <= {double(radius)}" for radius in radii),
    ]
    running_window = over(slice_key(keys), TIME_ORDER, FRAME_TO_CURRENT_ROW)
    piece_index = " + ".join(
        f"IF(snapshot_time > min(IF({event}, snapshot_time, NULL)) {running_window}, 1, 0)"
        for event in candidate_events
    )
    rows = with_expr_columns(order_slices(points, limits, keys), piece=piece_index)
    return aggregate_pieces(rows, [*keys, "piece"], **_ROW_AGGREGATES, **partial_aggs)


def mark_events(
    pieces: DataFrame,
    gap_seconds: int | str,
    landing_km: str,
    keys: Sequence[str] = TRACK,
) -> DataFrame:
    """Add each piece's ``session`` and that session's ``event_time``, null if it has no landing.

    ``gap_seconds`` and ``landing_km`` are SQL literals or names of key columns.
    """
    linked = with_expr_columns(
        link_pieces(pieces, gap_seconds, keys),
        touchdown_km=f"least(touchdown_km, {_TOUCHDOWN_KM})",
    )
    landed_at = f"IF(touchdown_km <= {landing_km}, last_time, NULL)"
    return with_expr_columns(
        linked, event_time=f"min({landed_at}) {over([*keys, 'session'])}"
    )


def summarise(marked_pieces: DataFrame, **extra_aggs: str) -> DataFrame:
    """Merge the pieces from ``mark_events`` into one summary row per approach."""
    approach_keys = [*NATURAL_KEY, "session"]
    pieces = marked_pieces.filter("last_time <= event_time")
    merged = pieces.groupBy(*approach_keys).agg(
        *alias_exprs(**PIECE_MERGE_AGGREGATES, **extra_aggs)
    )
    derived_exprs = {
        "start_time": "first_time",
        "duration_seconds": "landing_time - first_time",
        "start_distance": "distance_km",
        "mean_vertical_rate": "try_divide(rate_sum, rate_count)",
    }
    summary_exprs = (
        f"{derived_exprs.get(name, name)} AS {name}" for name in SUMMARY_COLUMNS
    )
    return merged.selectExpr(*approach_keys, *summary_exprs, *extra_aggs)


def build_marked_pieces(
    points: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, **partial_aggs: str
) -> DataFrame:
    """Aggregate track points into pieces labelled with their session and its landing event."""
    pieces = split_into_pieces(points, limits, **partial_aggs)
    return mark_events(pieces, limits.gap_seconds, double(limits.landing_km))


def detect_approaches(
    points: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    first: Sequence[str] = (),
    last_airborne: Sequence[str] = (),
) -> DataFrame:
    """Return one row per approach with its natural key, ``session`` and summary columns.

    The track points are read and shuffled once, and never joined. Columns requested from the
    first row or the last airborne row are added as ``first_<name>`` and ``last_airborne_<name>``.
    """
    partial_aggs, merge_aggs = {}, {}
    for name in first:
        partial_aggs[f"first_{name}"] = f"min_by({name}, place)"
        merge_aggs[f"first_{name}"] = f"min_by(first_{name}, piece_no)"
    for name in last_airborne:
        partial_aggs[f"last_airborne_{name}"] = f"max_by({name}, {_AIRBORNE_ROW})"
        merge_aggs[f"last_airborne_{name}"] = (
            f"max_by(last_airborne_{name}, {_AIRBORNE_PIECE})"
        )
    return summarise(build_marked_pieces(points, limits, **partial_aggs), **merge_aggs)


def number_approaches(
    approaches: DataFrame, step: str = "1L", then_by: Sequence[str] = ()
) -> DataFrame:
    """Add a sequential ``approach_id`` per airport, from 1, by event time, address and callsign.

    The input is checkpointed, so prune unneeded columns first. If an approach has several
    rows, ``then_by`` orders them and ``step`` must be 1 on the first and 0 on the others.
    """
    return with_running_aggregates(
        checkpoint(approaches),
        keys=["airport"],
        slices=[floor_to("event_time", MINUTE)],
        order=["event_time", "icao24", "callsign", *then_by],
        fold=SUM,
        approach_id=step,
    )


def build_approach_table(
    points: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the numbered approaches with the 17 columns of the stored table."""
    return number_approaches(detect_approaches(points, limits)).selectExpr(
        *APPROACH_COLUMNS
    )


def approach_points(
    points: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the track points that belong to an approach, including all rows at the event's time.

    Adds ``approach_id``, ``point_no`` (from 1 in time order), ``seconds_to_event``, and the
    approach's ``start_time``, ``event_time`` and ``approach_size`` in points.
    """
    pieces = build_marked_pieces(points, limits).filter("last_time <= event_time")
    slices = pieces.groupBy(*NATURAL_KEY, "slice").agg(
        *alias_exprs(points="sum(points)", first_time="min(first_time)")
    )
    slices = slices.selectExpr(
        *NATURAL_KEY,
        "slice",
        f"sum(points) {over(NATURAL_KEY, ['slice'], FRAME_TO_CURRENT_ROW)} - points AS points_before",
        f"sum(points) {over(NATURAL_KEY)} AS approach_size",
        f"min(first_time) {over(NATURAL_KEY)} AS start_time",
    )
    slices = number_approaches(
        slices, step="IF(points_before = 0, 1L, 0L)", then_by=["slice"]
    )
    slices = broadcast_if_small(checkpoint(slices))
    joined = with_slice(points, limits).join(slices, slice_key())
    return with_expr_columns(
        joined.filter("snapshot_time <= event_time"),
        point_no=f"points_before + row_number() {over(slice_key(), TIME_ORDER)}",
        seconds_to_event="event_time - snapshot_time",
    ).drop("slice", "shard", "points_before")
