"""Streaming aggregates for ring traffic, latest aircraft positions and feed health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from shortfinal.functions.expressions import with_expr_columns, alias_exprs, struct_of
from shortfinal.functions.geodesy import VALID_POSITION
from shortfinal.functions.times import floor_to, partition_day
from shortfinal.jobs.outputs import airport_fingerprint
from shortfinal.operators.proximity import (
    airborne_positions,
    explode_rings,
    join_nearby_airports,
)
from shortfinal.operators.snapshots import parse_polls
from shortfinal.operators.tracks import TIME_ORDER, strip_callsigns
from shortfinal.schemas import STATE_FIELDS
from shortfinal.settings import RING_RADII_KM
from shortfinal.sources.store import Store, Table
from shortfinal.streaming.batches import build_store_writer, merge_partial_aggregates

_WINDOW_DAY = partition_day("unix_seconds(window_start)")

RING_TRAFFIC = Table("ring_traffic", _WINDOW_DAY)
LATEST_POSITIONS = Table("latest_positions")
POLL_HEALTH = Table("poll_health", _WINDOW_DAY)
FEED_HEALTH = Table("feed_health", _WINDOW_DAY)

_HEALTH_COUNTERS = {
    "files": "1",
    "unreadable_files": "IF(readable, 0, 1)",
    "empty_files": "IF(array_size(states) = 0, 1, 0)",
    "records": "array_size(states)",
    "missing_position": "array_size(filter(states, s -> s.latitude + s.longitude IS NULL))",
    "missing_callsign": "array_size(filter(states, s -> s.callsign IS NULL))",
}


def build_ring_traffic_writer(
    states: DataFrame,
    airports: DataFrame,
    output: str,
    radii_km: Sequence[int] = RING_RADII_KM,
    slide_seconds: int = 900,
    slides_per_window: int = 4,
) -> DataStreamWriter:
    """Count airborne states per airport, ring and sliding window of poll time."""
    group_keys = ["airport", "radius_km", "window_start"]
    sliding_window = window(
        "slot",
        f"{slides_per_window * slide_seconds} seconds",
        f"{slide_seconds} seconds",
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_keys).agg(*alias_exprs(records="sum(records)"))

    def process_batch(batch: DataFrame, store: Store) -> None:
        nearby_states = join_nearby_airports(
            airborne_positions(batch), airports, max(radii_km)
        )
        slot_expr = f"timestamp_seconds({floor_to('snapshot_time', slide_seconds)})"
        slot_counts = (
            explode_rings(nearby_states, radii_km)
            .groupBy(*group_keys[:2], *alias_exprs(slot=slot_expr))
            .count()
        )
        window_counts = slot_counts.withColumn("window", sliding_window).selectExpr(
            *group_keys[:2], "window.start AS window_start", "count AS records"
        )
        merge_partial_aggregates(store, RING_TRAFFIC, window_counts, sum_counts)

    pruned_states = states.drop(
        "row_seq", *set(STATE_FIELDS) - {"latitude", "longitude", "on_ground"}
    )
    parameters = (
        sorted(radii_km),
        slide_seconds,
        slides_per_window,
        airport_fingerprint(airports),
    )
    return build_store_writer(
        pruned_states, output, "ring_traffic", process_batch, parameters
    )


def build_latest_positions_writer(states: DataFrame, output: str) -> DataStreamWriter:
    """Maintain each aircraft's latest state with a valid position, first-seen time and state count.

    The table has one row per ICAO address, so it is small enough to overwrite on every batch.
    """
    columns = ["row_seq", "snapshot_time", *STATE_FIELDS]

    def process_batch(batch: DataFrame, store: Store) -> None:
        valid_states = batch.filter(
            f"icao24 IS NOT NULL AND {VALID_POSITION}"
        ).selectExpr(*columns)
        incoming = with_expr_columns(
            valid_states, first_time="snapshot_time", states="1L"
        )
        existing = store.read(LATEST_POSITIONS, if_absent=incoming.schema)
        by_aircraft = existing.unionByName(incoming).groupBy("icao24")
        merged = by_aircraft.agg(
            *alias_exprs(
                newest=f"max_by({struct_of(columns)}, {struct_of(TIME_ORDER)})",
                first_time="min(first_time)",
                states="sum(states)",
            )
        )
        positions = merged.selectExpr("newest.*", "first_time", "states")
        store.replace(LATEST_POSITIONS, strip_callsigns(positions))

    return build_store_writer(states, output, "latest_positions", process_batch)


def feed_health(
    documents: DataFrame, output: str, window_seconds: int = 300
) -> DataStreamWriter:
    """Count malformed files, empty polls and missing values per tumbling window of capture time.

    Distinct poll counts are not additive across batches, so the counters are stored per window and
    poll time, and the health table is derived from them.
    """
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in _HEALTH_COUNTERS}
    window_start_expr = (
        f"timestamp_seconds({floor_to('unix_seconds(captured_at)', window_seconds)})"
    )
    counter_exprs = {name: f"bigint({expr})" for name, expr in _HEALTH_COUNTERS.items()}

    def aggregate_by_poll(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "snapshot_time").agg(
            *alias_exprs(**sum_exprs)
        )

    def process_batch(batch: DataFrame, store: Store) -> None:
        file_metrics = parse_polls(batch).select(
            *alias_exprs(
                window_start=window_start_expr,
                snapshot_time="snapshot_time",
                **counter_exprs,
            )
        )
        day_filter = merge_partial_aggregates(
            store, POLL_HEALTH, file_metrics, aggregate_by_poll
        )
        by_window = store.read(POLL_HEALTH, day_filter).groupBy("window_start")
        window_metrics = by_window.agg(
            *alias_exprs(polls="count(snapshot_time)", **sum_exprs)
        ).selectExpr(
            "window_start",
            "files",
            "unreadable_files",
            "empty_files",
            "polls",
            "records",
            "missing_position",
            "missing_callsign",
        )
        store.replace(FEED_HEALTH, window_metrics, day_filter)

    return build_store_writer(
        documents, output, "feed_health", process_batch, window_seconds
    )
