"""Build and sessionize aircraft tracks near airports.

A *track* is the time-ordered states of one ICAO address and callsign near one airport. A time gap
longer than the session gap starts a new *session*.

Track keys can be heavily skewed: ground vehicles share an unset address and never leave the
airport. No operator here therefore processes a whole track in one task. Each track is split into
time *slices* no wider than the session gap, so a session can only start at a slice's first row.
Each slice is reduced to one or a few partial aggregates (*pieces*), and only those are windowed
per track: a few per hour, regardless of the number of states. ``crowds`` further shards any slice
that is still too large.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shortfinal.cluster import spread
from shortfinal.functions.callsigns import strip_whitespace
from shortfinal.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    double,
    alias_exprs,
    over,
    struct_of,
)
from shortfinal.operators.crowds import shard_columns, shard_skewed_hours, time_slice
from shortfinal.operators.proximity import join_nearby_airports
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds

TRACK = ("airport", "icao24", "callsign")
SESSION = (*TRACK, "session")
TIME_ORDER = ("snapshot_time", "row_seq")

HAS_TRACK_KEY = "(icao24 IS NOT NULL AND callsign IS NOT NULL)"


def is_landing(limits: Thresholds) -> str:
    """Return a SQL predicate for an air-to-ground transition near the airport.

    A null flag counts as neither airborne nor on the ground.
    """
    return f"(on_ground AND NOT previous_on_ground AND distance_km <= {double(limits.landing_km)})"


def is_takeoff(limits: Thresholds) -> str:
    """Return a SQL predicate for a ground-to-air transition near the airport."""
    return f"(previous_on_ground AND NOT on_ground AND distance_km <= {double(limits.landing_km)})"


def strip_callsigns(states: DataFrame) -> DataFrame:
    """Trim whitespace from callsigns; nulls stay null and blanks become empty strings."""
    return with_expr_columns(states, callsign=strip_whitespace("callsign"))


def with_arrival_order(states: DataFrame) -> DataFrame:
    """Ensure that ``row_seq``, the tie-breaker within a poll time, orders all states.

    Archived rows sort first, followed by rows from files by file name and array index. A Parquet
    table with none of these columns falls back to storage order.
    """
    available_columns = [
        name for name in ("file_name", "state_no", "row_seq") if name in states.columns
    ]
    if available_columns == ["row_seq"]:
        return states
    sort_columns = available_columns or ["_metadata.file_path", "_metadata.row_index"]
    return with_expr_columns(states, row_seq=struct_of(sort_columns))


def filter_trackable_states(states: DataFrame) -> DataFrame:
    """Keep states with a non-null ICAO address and callsign, and trim the callsigns."""
    return strip_callsigns(states.filter(HAS_TRACK_KEY))


def track_points(
    states: DataFrame, airports: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per trackable state and airport within the approach radius."""
    nearby = join_nearby_airports(
        filter_trackable_states(with_arrival_order(states)),
        airports,
        limits.approach_km,
    )
    return shard_skewed_hours(nearby, limits.max_slice_rows)


def slice_key(keys: Sequence[str] = TRACK) -> list[str]:
    """Return the columns that identify a slice.

    ``slice`` comes first because Spark sorts fastest on a selective leading column.
    """
    return ["slice", *keys]


def with_slice(points: DataFrame, limits: Thresholds) -> DataFrame:
    """Add ``slice``, which numbers a track's slices in ascending order."""
    return with_expr_columns(points, slice=time_slice(points, limits.slice_seconds))


def order_slices(
    points: DataFrame, limits: Thresholds, keys: Sequence[str] = TRACK
) -> DataFrame:
    """Add ``slice``, then the row number ``place`` and ``previous_on_ground`` within each slice."""
    slice_window = over(slice_key(keys), TIME_ORDER)
    return with_expr_columns(
        spread(with_slice(points, limits), slice_key(keys)),
        place=f"row_number() {slice_window}",
        previous_on_ground=f"lag(on_ground) {slice_window}",
    )


def aggregate_pieces(
    ordered_points: DataFrame, keys: Sequence[str] = TRACK, **partial_aggs: str
) -> DataFrame:
    """Aggregate the output of ``order_slices`` to one piece per key and slice.

    A piece takes ``on_ground`` and ``distance_km`` from its first row. After ``link_pieces``,
    ``is_landing`` and ``is_takeoff`` therefore work on pieces as they do on rows, and detect
    transitions that cross a slice boundary.
    """
    return ordered_points.groupBy(*slice_key(keys)).agg(
        *alias_exprs(
            first_time="min(snapshot_time)",
            last_time="max(snapshot_time)",
            points="count(*)",
            on_ground="min_by(on_ground, place)",
            distance_km="min_by(distance_km, place)",
            last_on_ground="max_by(on_ground, place)",
            **partial_aggs,
        )
    )


def link_pieces(
    pieces: DataFrame, gap_seconds: int | str, keys: Sequence[str] = TRACK
) -> DataFrame:
    """Add each piece's ``piece_no, session`` and its first row's ``time_gap, previous_on_ground``."""
    sort_columns = ["first_time", "slice"]
    track_window = over(keys, sort_columns)
    linked = with_expr_columns(
        pieces,
        piece_no=f"row_number() {track_window}",
        time_gap=f"first_time - lag(last_time) {track_window}",
        previous_on_ground=f"lag(last_on_ground) {track_window}",
    )
    is_same_session = f"time_gap <= {gap_seconds}"
    return with_expr_columns(
        linked,
        session=f"sum(IF({is_same_session}, 0, 1)) {over(keys, sort_columns, FRAME_TO_CURRENT_ROW)}",
        previous_on_ground=f"IF({is_same_session}, previous_on_ground, NULL)",
    )


def session_pieces(
    points: DataFrame, limits: Thresholds, **partial_aggs: str
) -> DataFrame:
    """Return one sessionized piece per track and slice, with the given partial aggregates."""
    return link_pieces(
        aggregate_pieces(order_slices(points, limits), **partial_aggs),
        limits.gap_seconds,
    )


def _slice_sort_key(points: DataFrame, limits: Thresholds) -> str:
    """Return a SQL sort key equivalent to ``TIME_ORDER`` within a slice.

    If both columns are bigint they are packed into one number, because aggregating by a struct
    makes Spark sort each task's entire input first.
    """
    if any(dtype != "bigint" for name, dtype in points.dtypes if name in TIME_ORDER):
        return struct_of(TIME_ORDER)
    offset_seconds = f"CAST(pmod(snapshot_time, {limits.slice_seconds}) AS DECIMAL(17))"
    return f"{offset_seconds} * {2**65}BD + coalesce(row_seq, {-(2**63) - 1}BD)"


def sessionize(points: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add ``time_gap, new_session, session, previous_on_ground`` to every track point.

    Sessions are numbered from 1 within a track. The points are shuffled once, by track and slice;
    the values each slice needs from earlier slices are aggregated before that shuffle.
    """
    sliced = with_slice(points, limits)
    # An input file covers few slices, so icao24 is the selective leading column here.
    pieces = sliced.groupBy("icao24", "slice", "callsign", "airport").agg(
        *alias_exprs(
            first_time="min(snapshot_time)",
            last_time="max(snapshot_time)",
            last_on_ground=f"max_by(on_ground, {_slice_sort_key(points, limits)})",
        )
    )
    slice_starts = link_pieces(pieces, limits.gap_seconds).selectExpr(
        *SESSION,
        "slice",
        "time_gap AS opening_gap",
        "previous_on_ground AS opening_flag",
    )
    slice_window = over(slice_key(), TIME_ORDER)
    previous_time = f"lag(snapshot_time) {slice_window}"
    rows = with_expr_columns(
        spread(sliced, slice_key()).join(slice_starts, slice_key()),
        time_gap=f"coalesce(snapshot_time - {previous_time}, opening_gap)",
        previous_on_ground=f"IF({previous_time} IS NULL, opening_flag, lag(on_ground) {slice_window})",
    )
    rows = with_expr_columns(
        rows, new_session=f"coalesce(time_gap > {limits.gap_seconds}, true)"
    )
    return rows.drop("slice", "opening_gap", "opening_flag")


def select_change_points(
    points: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    flags: Sequence[str] = ("on_ground",),
) -> DataFrame:
    """Keep each slice's first and last points, and any point where one of the flags changes.

    This small subset yields the same sessions and transitions as the full input.
    """
    slice_window = over(slice_key(), TIME_ORDER)
    flags_unchanged = f"{struct_of(flags)} = lag({struct_of(flags)}) {slice_window}"
    rows = with_expr_columns(
        with_slice(points, limits),
        is_inner=f"{flags_unchanged} AND lead(true) {slice_window}",
    )
    change_points = rows.filter("is_inner IS NOT TRUE")
    return change_points.selectExpr(
        *TRACK, *TIME_ORDER, *flags, "distance_km", *shard_columns(points)
    )


def landing_transitions(
    sessions: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Filter the output of ``sessionize`` to air-to-ground transitions near the airport."""
    return sessions.filter(is_landing(limits))


def landing_events(
    points: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each session's first landing transition, with the total count in ``transitions``."""
    state_struct = struct_of([*TIME_ORDER, "distance_km", "baro_altitude", "velocity"])
    landing_condition = is_landing(limits)
    pieces = session_pieces(
        points,
        limits,
        opening=f"min_by({state_struct}, place)",
        event=f"min_by({state_struct}, place) FILTER (WHERE {landing_condition})",
        transitions=f"count_if({landing_condition})",
    )
    landing_pieces = with_expr_columns(
        pieces,
        event=f"IF({landing_condition}, opening, event)",
        transitions=f"transitions + IF({landing_condition}, 1, 0)",
    ).filter("transitions > 0")
    events = landing_pieces.groupBy(*SESSION).agg(
        *alias_exprs(event="min_by(event, piece_no)", transitions="sum(transitions)")
    )
    fields = ("row_seq", "snapshot_time", "distance_km", "baro_altitude", "velocity")
    return events.selectExpr(
        *SESSION, *(f"event.{name}" for name in fields), "transitions"
    )
