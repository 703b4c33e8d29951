"""Data quality queries for raw poll files and the state archive."""

from pyspark.sql import DataFrame, SparkSession

from shortfinal.analytics import file_quality, state_quality
from shortfinal.jobs import curate
from shortfinal.plans.inputs import Inputs


def inspect_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw poll files for data quality and airborne traffic around each airport."""
    inputs = Inputs(spark, data_dir)
    return file_quality.profile_files(inputs.state_documents, inputs.airports)


def audit_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each poll file's audit result: unreadable, duplicate, count mismatch, empty or valid."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("audit")
    curate.audit_files(inputs.state_documents, store)
    return store.read(curate.FILE_VERDICTS)


def state_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which state fields appear in the raw files and when, to detect schema drift."""
    return file_quality.profile_schema_drift(Inputs(spark, data_dir).state_documents)


def validate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine states that landing detection cannot use and return them with all rejection reasons."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("validation")
    curate.validate_states(inputs.states, store)
    quarantined = store.read(curate.QUARANTINED_STATES)
    return quarantined.select(
        "row_seq", "snapshot_time", "icao24", "reasons", "reason_count"
    )


def daily_state_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for the state archive."""
    return state_quality.compute_daily_quality(Inputs(spark, data_dir).states)


def dedup_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write states deduplicated by track and time, flagging conflicting duplicates."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("unique")
    curate.deduplicate_states(inputs.states, store)
    return store.read(curate.UNIQUE_STATES)


def sorted_track_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive sorted by track and return each state's sort position."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("sorted")
    curate.store_by_track(inputs.states, store)
    sorted_states = curate.read_by_track(store)
    return sorted_states.select(
        "sort_no", "row_seq", "icao24", "callsign", "snapshot_time"
    )


def stale_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the staleness of reported positions per aircraft."""
    return state_quality.compute_staleness(Inputs(spark, data_dir).states)


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over five minutes between polls, during which landings may have been missed."""
    return state_quality.find_feed_gaps(Inputs(spark, data_dir).states)


def late_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late states arrive, which determines how long results must accept updates."""
    return state_quality.compute_lateness(Inputs(spark, data_dir).states)


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position changes within a track that imply an impossible speed."""
    return state_quality.position_jumps(Inputs(spark, data_dir).states)
