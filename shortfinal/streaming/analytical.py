"""Update the analytical table incrementally from the aircraft state and weather streams.

A late-arriving state can add, change or remove an approach, so each batch replays the stored points
of every affected track, starting from the batch's earliest slice for that track. Points at or after
the *horizon*, one session gap past the last stored day, do not trigger a replay.

To avoid replaying a session from its start, which for a ground vehicle may be months back, the
store keeps the session's *progress*: its cumulative aggregates after each piece. The cost of a
batch therefore depends on how late its states are, not on the length of the history, and only
day partitions with changed rows are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shortfinal import schemas
from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    double,
    alias_exprs,
    over,
    struct_of,
)
from shortfinal.functions.times import floor_to, partition_day
from shortfinal.jobs.outputs import airport_fingerprint
from shortfinal.operators.approaches import (
    NATURAL_KEY,
    PIECE_MERGE_AGGREGATES,
    SUMMARY_COLUMNS,
    split_into_pieces,
    mark_events,
    summarise,
)
from shortfinal.operators.crowds import shard_skewed_hours
from shortfinal.operators.proximity import join_nearby_airports
from shortfinal.operators.tracks import (
    SESSION,
    TIME_ORDER,
    TRACK,
    filter_trackable_states,
)
from shortfinal.operators.weather import (
    WEATHER_KEY,
    deduplicate_observations,
    expand_measures,
    filter_valid_observations,
    with_landing_weather,
)
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds
from shortfinal.sources.changes import replace_rows
from shortfinal.sources.store import Store, Table, match_days_since
from shortfinal.streaming.batches import DELIVERY_COLUMN, build_store_writer

LIVE_ANALYTICAL = Table("live_approaches_weather", partition_day("event_time"))
TRACK_POINTS = Table("track_points", partition_day("snapshot_time"))
SESSION_PROGRESS = Table("session_progress", partition_day("last_time"))
FIRST_OBSERVATIONS = Table("first_observations")

_POINT_COLUMNS = (*TRACK, *TIME_ORDER, "distance_km", "on_ground")
_MEASUREMENT_COLUMNS = ("baro_altitude", "velocity", "vertical_rate")


def build_analytical_writer(
    states: DataFrame,
    observations: DataFrame,
    airports: DataFrame,
    output: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataStreamWriter:
    """Build a writer that maintains approaches joined with the weather for their landing hour.

    The streams are unioned into one query, so they share a checkpoint and never write concurrently.
    Records may arrive out of order, both within and across the streams.
    """

    def select_with_delivery(stream: DataFrame, *columns: str) -> DataFrame:
        return stream.selectExpr(
            *columns, *{DELIVERY_COLUMN}.intersection(stream.columns)
        )

    weather = select_with_delivery(
        observations, f"{struct_of(schemas.WEATHER_OBSERVATIONS.names)} AS weather"
    )
    states = select_with_delivery(states, *schemas.AIRCRAFT_STATES.names)
    combined_stream = states.unionByName(weather, allowMissingColumns=True)
    process_batch = partial(_apply_batch, airports=airports, limits=limits)
    parameters = (limits, airport_fingerprint(airports))
    return build_store_writer(
        combined_stream, output, "approaches_weather", process_batch, parameters
    )


def _apply_batch(
    batch: DataFrame, store: Store, airports: DataFrame, limits: Thresholds
) -> None:
    horizon = store.end_of(TRACK_POINTS) + limits.gap_seconds
    points = join_nearby_airports(
        filter_trackable_states(batch.drop("weather")), airports, limits.approach_km
    )
    points = store.append(
        TRACK_POINTS, points.selectExpr(*_POINT_COLUMNS, *_MEASUREMENT_COLUMNS)
    )
    earliest_slice_expr = f"min({floor_to('snapshot_time', limits.slice_seconds)})"
    overlapping_points = points.filter(f"snapshot_time < {horizon}")
    replay_starts = checkpoint(
        overlapping_points.groupBy(*TRACK).agg(*alias_exprs(since=earliest_slice_expr))
    )
    states_since = replay_starts.selectExpr("min(since)").first()[0]
    replay_starts = broadcast_if_small(replay_starts)

    recomputed = _reprocess_tracks(store, replay_starts, states_since, horizon, limits)
    updated_hours = _upsert_first_observations(batch.selectExpr("weather.*"), store)
    weather_since = updated_hours.selectExpr("unix_seconds(min(weather_time))").first()[
        0
    ]
    weather = expand_measures(deduplicate_observations(store.read(FIRST_OBSERVATIONS)))

    # An approach's weather hour is never after its event, so new weather can't affect earlier days.
    day_filter = match_days_since(
        min((t for t in (states_since, weather_since) if t is not None), default=None)
    )
    recomputed = with_landing_weather(recomputed, weather)
    existing = store.read(LIVE_ANALYTICAL, day_filter, if_absent=recomputed.schema)
    affected = (
        existing.join(replay_starts, [*TRACK], "left")
        .join(with_expr_columns(updated_hours, has_news="true"), [*WEATHER_KEY], "left")
        .filter("event_time >= since OR has_news")
    )
    stale_weather_rows = affected.filter("since IS NULL OR event_time < since").select(
        *NATURAL_KEY, *SUMMARY_COLUMNS
    )
    updated = recomputed.union(with_landing_weather(stale_weather_rows, weather))
    replace_rows(store, LIVE_ANALYTICAL, affected.select(*recomputed.columns), updated)


def _reprocess_tracks(
    store: Store,
    replay_starts: DataFrame,
    start_time: int | None,
    horizon: int,
    limits: Thresholds,
) -> DataFrame:
    """Replay each track from its ``since`` (default: the horizon) and return those approaches."""
    start_time = horizon if start_time is None else start_time
    points = shard_skewed_hours(
        store.read(TRACK_POINTS, match_days_since(start_time)), limits.max_slice_rows
    )
    points = points.filter("airport IS NOT NULL").join(replay_starts, [*TRACK], "left")
    points = with_expr_columns(points, since=f"coalesce(since, {horizon})")
    pieces = split_into_pieces(
        points.filter("snapshot_time >= since"), limits, since="min(since)"
    )
    piece_columns = [*TRACK, *PIECE_MERGE_AGGREGATES]

    day_filter = match_days_since(start_time, limits.gap_seconds)
    existing_progress = store.read(
        SESSION_PROGRESS, day_filter, if_absent=pieces.selectExpr(*piece_columns).schema
    )
    affected_progress = existing_progress.join(replay_starts, [*TRACK])
    prior_progress = (
        affected_progress.filter("last_time < since")
        .groupBy(*TRACK, "since")
        .agg(
            *alias_exprs(
                piece=f"max_by({struct_of(PIECE_MERGE_AGGREGATES)}, struct(last_time, points))"
            )
        )
        .selectExpr(*TRACK, "piece.*", "since", "NULL AS slice")
    )
    replayed_pieces = prior_progress.union(
        pieces.selectExpr(*piece_columns, "since", "slice")
    )
    marked_pieces = checkpoint(
        mark_events(replayed_pieces, limits.gap_seconds, double(limits.landing_km))
    )

    cumulative_window = over(SESSION, ["piece_no"], FRAME_TO_CURRENT_ROW)
    progress = with_expr_columns(
        marked_pieces,
        **{
            name: f"{expr} {cumulative_window}"
            for name, expr in PIECE_MERGE_AGGREGATES.items()
        },
    )
    progress = progress.filter("last_time >= since").selectExpr(*piece_columns)
    stale_progress = affected_progress.filter("last_time >= since").selectExpr(
        *piece_columns
    )
    replace_rows(store, SESSION_PROGRESS, stale_progress, progress)
    return summarise(marked_pieces.filter("event_time >= since")).selectExpr(
        *NATURAL_KEY, *SUMMARY_COLUMNS
    )


def _upsert_first_observations(observations: DataFrame, store: Store) -> DataFrame:
    """Append observations that are now the earliest for their airport and hour; return their keys."""
    incoming = deduplicate_observations(filter_valid_observations(observations))
    existing_by_key = store.read(FIRST_OBSERVATIONS, if_absent=incoming.schema).groupBy(
        *WEATHER_KEY
    )
    joined = incoming.join(
        existing_by_key.agg(*alias_exprs(known_from="min(file_name)")),
        [*WEATHER_KEY],
        "left",
    )
    updates = joined.filter("known_from IS NULL OR file_name < known_from").drop(
        "known_from"
    )
    return store.append(FIRST_OBSERVATIONS, updates).select(*WEATHER_KEY)
