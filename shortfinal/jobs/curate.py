"""Jobs that validate, deduplicate, sort or aggregate states and raw files into curated tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from shortfinal.analytics import (
    file_quality,
    flights,
    identities,
    state_quality,
    traffic,
)
from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    alias_exprs,
    over,
)
from shortfinal.functions.times import partition_day
from shortfinal.jobs.outputs import Report, log_report
from shortfinal.operators.tracks import TIME_ORDER, strip_callsigns, track_points
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds
from shortfinal.sources.store import Store, Table, match_affected_partitions

FILE_VERDICTS = Table("file_verdicts")
ACCEPTED_STATES = Table("accepted_states")
QUARANTINED_STATES = Table("quarantined_states")
UNIQUE_STATES = Table("unique_states")
STATES_BY_TRACK = Table("states_by_track")
CALLSIGN_HISTORY = Table("callsign_history")
DEPARTURES = Table("departures", partition_day("takeoff_time"))
FLIGHTS = Table("flights", partition_day("first_time"))
AIRCRAFT_SKETCHES = Table("aircraft_sketches", "utc_date")


def audit_files(documents: DataFrame, store: Store) -> Report:
    """Overwrite the audit results for raw poll files, and report file counts by status."""
    store.replace(FILE_VERDICTS, file_quality.audit_files(documents))
    store.commit()
    counts = store.read(FILE_VERDICTS).groupBy("status").count().collect()
    return log_report("audit_files", **dict(sorted(counts)))


def validate_states(states: DataFrame, store: Store) -> Report:
    """Split states into accepted and quarantined tables, and report violation counts by rule."""
    accepted, rejected = state_quality.split_valid(states)
    store.replace(ACCEPTED_STATES, accepted)
    store.replace(QUARANTINED_STATES, rejected.hint("rebalance"))
    store.commit()
    rule_aggs = {
        rule: f"count_if({condition})"
        for rule, condition in state_quality.VALIDATION_RULES.items()
    }
    counts = (
        store.read(QUARANTINED_STATES)
        .agg(*alias_exprs(quarantined="count(*)", **rule_aggs))
        .first()
    )
    accepted_count = store.read(ACCEPTED_STATES).count()
    return log_report("validate_states", accepted=accepted_count, **counts.asDict())


def deduplicate_states(states: DataFrame, store: Store) -> Report:
    """Overwrite the deduplicated states table with one state per track and time."""
    store.replace(UNIQUE_STATES, state_quality.deduplicate(states))
    store.commit()
    counts = alias_exprs(
        kept="count(*)",
        removed="coalesce(sum(copies - 1), 0)",
        conflicting="count_if(conflicting)",
    )
    return log_report(
        "deduplicate_states", **store.read(UNIQUE_STATES).agg(*counts).first().asDict()
    )


def sort_by_track(states: DataFrame) -> DataFrame:
    """Sort states by ICAO address, stripped callsign, time and arrival order, with nulls last.

    The sort range-partitions on the full key, so a very long track is spread across many tasks.
    """
    sort_keys = (asc_nulls_last(name) for name in ("icao24", "callsign", *TIME_ORDER))
    return strip_callsigns(states).orderBy(*sort_keys)


def store_by_track(states: DataFrame, store: Store) -> Report:
    """Overwrite the sorted copy of the archive, which is clustered by aircraft."""
    store.replace(STATES_BY_TRACK, sort_by_track(states))
    store.commit()
    return log_report("store_by_track", rows=store.read(STATES_BY_TRACK).count())


def read_by_track(store: Store) -> DataFrame:
    """Read the sorted archive and add ``sort_no``, a 1-based global row number.

    The row number is the index within the Parquet file plus the row counts of all preceding files,
    which Spark numbers in sort order. Only one row per file is shuffled.
    """
    states = with_expr_columns(
        store.read(STATES_BY_TRACK),
        _file="_metadata.file_name",
        _index="_metadata.row_index",
    )
    file_number_patterns = (r"^part-(\d+)", r"[-.]c(\d+)\.")
    file_order = [
        f"int(regexp_extract(_file, r'{pattern}'))" for pattern in file_number_patterns
    ]
    offset_expr = (
        f"sum(count) {over([], file_order, FRAME_TO_CURRENT_ROW)} - count AS _before"
    )
    offsets = states.groupBy("_file").count().selectExpr("_file", offset_expr)
    with_offsets = states.join(broadcast_if_small(checkpoint(offsets)), "_file")
    return with_offsets.selectExpr(
        "_before + _index + 1 AS sort_no", "* EXCEPT (_file, _index, _before)"
    )


def store_callsign_history(states: DataFrame, store: Store) -> Report:
    """Overwrite the versioned history of each aircraft's callsigns."""
    store.replace(CALLSIGN_HISTORY, identities.build_callsign_history(states))
    store.commit()
    return log_report(
        "store_callsign_history", versions=store.read(CALLSIGN_HISTORY).count()
    )


def store_departures(
    states: DataFrame,
    airports: DataFrame,
    store: Store,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Report:
    """Overwrite the departures table, which summarises the climb after each take-off."""
    points = track_points(states, airports, limits)
    store.replace(
        DEPARTURES, flights.extract_departure_climbs(points, airports, limits)
    )
    store.commit()
    return log_report("store_departures", departures=store.read(DEPARTURES).count())


def store_flights(states: DataFrame, airports: DataFrame, store: Store) -> Report:
    """Overwrite the flights table, which includes overflights."""
    store.replace(FLIGHTS, flights.flight_legs(states, airports))
    store.commit()
    return log_report("store_flights", flights=store.read(FLIGHTS).count())


def store_aircraft_sketches(
    states: DataFrame, airports: DataFrame, store: Store
) -> Report:
    """Overwrite the aircraft sketch partitions for the days in ``states``.

    ``states`` must contain complete days. Other partitions are preserved, so a daily run needs
    only that day's states.
    """
    sketches = checkpoint(traffic.build_daily_aircraft_sketches(states, airports))
    store.replace(
        AIRCRAFT_SKETCHES,
        sketches,
        match_affected_partitions(AIRCRAFT_SKETCHES, sketches),
    )
    store.commit()
    return log_report("sketch_aircraft", sketches=sketches.count())
