"""Sessionization and landing alerts for a stream of aircraft states.

Both jobs maintain a session table, partitioned by the day each session was last seen. A batch can
only affect sessions last seen at most one session gap before its earliest state. It reads those
sessions for its own tracks and rewrites only the day partitions that change.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    FRAME_TO_PREVIOUS_ROW,
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    alias_exprs,
    over,
)
from shortfinal.functions.times import floor_to, partition_day
from shortfinal.jobs.outputs import airport_fingerprint
from shortfinal.operators.ordered import MIN, with_running_aggregates
from shortfinal.operators.proximity import join_nearby_airports
from shortfinal.operators.tracks import (
    SESSION,
    TRACK,
    aggregate_pieces,
    is_landing,
    filter_trackable_states,
    link_pieces,
    order_slices,
    with_slice,
)
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds
from shortfinal.sources.changes import replace_rows
from shortfinal.sources.store import Store, Table, match_days_since
from shortfinal.streaming.batches import build_store_writer

SESSIONS = Table("sessions", partition_day("last_time"))
ALERT_SESSIONS = Table("alert_sessions", partition_day("last_time"))
LANDING_ALERTS = Table("landing_alerts")

_ALERT_SESSION_SCHEMA = (
    "airport STRING, icao24 STRING, callsign STRING, first_time BIGINT, last_time BIGINT, "
    "points BIGINT, last_on_ground BOOLEAN, alerted BOOLEAN"
)
_MIN_BIGINT_SQL = f"{-(2**63)}L"


def build_session_writer(
    states: DataFrame,
    airports: DataFrame,
    output: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataStreamWriter:
    """Maintain one row per session. A late-arriving state may extend a session or merge two."""
    process_batch = partial(_merge_sessions, airports=airports, limits=limits)
    return build_store_writer(
        states,
        output,
        "sessions",
        process_batch,
        (limits, airport_fingerprint(airports)),
    )


def _filter_by_tracks(sessions: DataFrame, tracks: DataFrame) -> DataFrame:
    return sessions.join(
        broadcast_if_small(tracks.select(*TRACK)), [*TRACK], "left_semi"
    )


def _merge_sessions(
    batch: DataFrame, store: Store, airports: DataFrame, limits: Thresholds
) -> None:
    points = join_nearby_airports(
        filter_trackable_states(batch), airports, limits.approach_km
    )
    by_slice = with_slice(points, limits).groupBy(*TRACK, "slice")
    incoming = checkpoint(
        by_slice.agg(
            *alias_exprs(
                first_time="min(snapshot_time)",
                last_time="max(snapshot_time)",
                points="count(*)",
                airborne_points="count_if(NOT on_ground)",
                ground_points="count_if(on_ground)",
                min_distance="min(distance_km)",
            )
        ).drop("slice")
    )
    day_filter = match_days_since(
        incoming.selectExpr("min(first_time)").first()[0], limits.gap_seconds
    )
    tracks = incoming.select(*TRACK).distinct()
    existing = _filter_by_tracks(
        store.read(SESSIONS, day_filter, if_absent=incoming.schema), tracks
    )
    intervals = existing.unionByName(incoming)

    previous_end_expr = (
        f"max(last_time) {over(TRACK, ['first_time'], FRAME_TO_PREVIOUS_ROW)}"
    )
    intervals = with_expr_columns(
        intervals,
        opens=f"IF(first_time - {previous_end_expr} <= {limits.gap_seconds}, 0, 1)",
    )
    intervals = with_expr_columns(
        intervals, session=f"sum(opens) {over(TRACK, ['first_time'])}"
    )
    merged = intervals.groupBy(*SESSION).agg(
        *alias_exprs(
            first_time="min(first_time)",
            last_time="max(last_time)",
            points="sum(points)",
            airborne_points="sum(airborne_points)",
            ground_points="sum(ground_points)",
            min_distance="min(min_distance)",
        )
    )
    replace_rows(store, SESSIONS, existing, merged.drop("session"))


def landing_alerts(
    states: DataFrame,
    airports: DataFrame,
    output: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataStreamWriter:
    """Append one immutable alert per session, in the batch that contains its landing.

    To keep alerts final, a state is used only if it is newer than all previously received states
    of its track. Batches must arrive in ``row_seq`` order; an out-of-order batch raises an error,
    since it could have changed an alert.
    """
    process_batch = partial(_emit_landing_alerts, airports=airports, limits=limits)
    parameters = (limits, airport_fingerprint(airports))
    return build_store_writer(
        states, output, "landing_alerts", process_batch, parameters
    )


def _emit_landing_alerts(
    batch: DataFrame, store: Store, airports: DataFrame, limits: Thresholds
) -> None:
    points = join_nearby_airports(
        filter_trackable_states(batch), airports, limits.approach_km
    )
    # Only the first state per track and timestamp can be used, so deduplicate before the shuffle.
    first_state_exprs = {
        name: f"min_by({name}, row_seq)"
        for name in ("row_seq", "on_ground", "distance_km")
    }
    points = checkpoint(
        points.groupBy(*TRACK, "snapshot_time").agg(*alias_exprs(**first_state_exprs))
    )
    # Points more than a session gap past all stored sessions need no lookup, so share a null key.
    horizon = store.end_of(ALERT_SESSIONS) + limits.gap_seconds
    track_keys = alias_exprs(
        **{key: f"IF(snapshot_time >= {horizon}, NULL, {key})" for key in TRACK}
    )
    bounds_exprs = alias_exprs(
        oldest="min(snapshot_time)", first_seq="min(row_seq)", last_seq="max(row_seq)"
    )
    tracks = checkpoint(points.groupBy(*track_keys).agg(*bounds_exprs))
    batch_bounds = tracks.selectExpr("min(oldest)", "min(first_seq)", "max(last_seq)")
    earliest_time, first_seq, last_seq = batch_bounds.first()
    if first_seq is not None:
        if first_seq < store.notes.get("alerts_row_seq", first_seq):
            raise ValueError(
                f"row_seq {first_seq} arrived after {store.notes['alerts_row_seq']}"
            )
        store.notes["alerts_row_seq"] = last_seq
    day_filter = match_days_since(earliest_time, limits.gap_seconds)
    schema = StructType.fromDDL(_ALERT_SESSION_SCHEMA)
    existing = checkpoint(
        _filter_by_tracks(
            store.read(ALERT_SESSIONS, day_filter, if_absent=schema), tracks
        )
    )

    sessions = checkpoint(
        _extend_sessions(_drop_late_points(points, existing, limits), existing, limits)
    )
    alerts = sessions.filter("event IS NOT NULL AND NOT alerted").selectExpr(
        *TRACK,
        "event.row_seq",
        "event.snapshot_time",
        "event.distance_km",
        "first_time AS start_time",
        "points_to_event AS points",
    )
    store.append(LANDING_ALERTS, alerts)
    updated = with_expr_columns(
        sessions, alerted="alerted OR event IS NOT NULL"
    ).selectExpr(*existing.columns)
    replace_rows(store, ALERT_SESSIONS, existing, updated)


def _drop_late_points(
    points: DataFrame, existing_sessions: DataFrame, limits: Thresholds
) -> DataFrame:
    """Keep only points that are newer than all previously received points of their track.

    Such a point has the lowest ``row_seq`` at or after its timestamp, which is checked with a sliced
    running minimum in reverse time order. Each existing session acts as a sentinel for its last point.
    """
    sentinels = existing_sessions.selectExpr(
        *TRACK, "last_time AS snapshot_time", f"{_MIN_BIGINT_SQL} row_seq"
    )
    with_first_arrival = with_running_aggregates(
        points.unionByName(sentinels, allowMissingColumns=True),
        keys=TRACK,
        slices=[f"-{floor_to('snapshot_time', limits.slice_seconds)}"],
        order=["snapshot_time DESC", "row_seq"],
        fold=MIN,
        first_arrival="row_seq",
    )
    return with_first_arrival.filter(
        "row_seq = first_arrival AND distance_km IS NOT NULL"
    )


def _extend_sessions(
    points: DataFrame, existing_sessions: DataFrame, limits: Thresholds
) -> DataFrame:
    """Merge newer points into sessions, setting ``event`` to each session's first new landing."""
    landing_condition = is_landing(limits)
    event_struct = "struct(row_seq, snapshot_time, distance_km, place)"
    pieces = aggregate_pieces(
        order_slices(points, limits),
        opening=f"min_by({event_struct}, place)",
        event=f"min_by({event_struct}, place) FILTER (WHERE {landing_condition})",
    )
    linked_pieces = with_expr_columns(
        link_pieces(
            pieces.unionByName(existing_sessions, allowMissingColumns=True),
            limits.gap_seconds,
        ),
        event=f"IF({landing_condition}, opening, event)",
        points_before=f"sum(points) {over(SESSION, ['first_time'], FRAME_TO_CURRENT_ROW)} - points",
    )
    event_order_expr = "IF(event IS NULL, NULL, first_time)"
    return linked_pieces.groupBy(*SESSION).agg(
        *alias_exprs(
            first_time="min(first_time)",
            last_time="max(last_time)",
            points="sum(points)",
            last_on_ground="max_by(last_on_ground, first_time)",
            alerted="coalesce(bool_or(alerted), false)",
            event=f"min_by(event, {event_order_expr})",
            points_to_event=f"min_by(points_before + event.place, {event_order_expr})",
        )
    )
