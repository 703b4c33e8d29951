"""Data quality checks on raw poll files before ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType, StringType

from shortfinal import schemas
from shortfinal.analytics.state_quality import QUALITY_COUNTERS, VOLUME_COUNTERS
from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import with_expr_columns, alias_exprs
from shortfinal.operators.groups import with_group_totals
from shortfinal.operators.proximity import (
    ring_totals,
    smallest_ring,
    with_candidate_airports,
)
from shortfinal.operators.snapshots import parse_polls, explode_poll_entries
from shortfinal.settings import RING_RADII_KM

_FILE_COUNTERS = {
    "snapshots": "count_if(readable AND state_no <= 1)",
    "unreadable_files": "count_if(NOT readable)",
}


def _explode_states(documents: DataFrame) -> DataFrame:
    entries = explode_poll_entries(parse_polls(documents, schemas.STATE))
    return entries.select("readable", "state_no", "state.*")


def _partial_agg_exprs(
    state_counters: dict[str, str], counted: str = "true"
) -> dict[str, str]:
    """Build additive aggregates for ``_explode_states`` rows grouped by at least ``icao24``."""
    return {
        name: f"{expr} FILTER (WHERE {counted})"
        for name, expr in _FILE_COUNTERS.items()
    } | {
        name: f"{expr} FILTER (WHERE {counted} AND state_no > 0)"
        for name, expr in state_counters.items()
        if name != "unique_aircraft"
    }


def _sum_partial_counts(
    partial_counts: DataFrame, state_counters: dict[str, str]
) -> DataFrame:
    agg_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in _FILE_COUNTERS | state_counters
    }
    agg_exprs["unique_aircraft"] = (
        "count(DISTINCT IF(records > 0, struct(icao24), NULL))"
    )
    return partial_counts.agg(*alias_exprs(**agg_exprs))


def compute_file_totals(documents: DataFrame) -> DataFrame:
    """Count files, state records and distinct aircraft in a single pass, returning one row."""
    by_address = (
        _explode_states(documents)
        .groupBy("icao24")
        .agg(*alias_exprs(**_partial_agg_exprs(VOLUME_COUNTERS)))
    )
    return _sum_partial_counts(by_address, VOLUME_COUNTERS)


def profile_files(
    documents: DataFrame, airports: DataFrame, radii_km: Sequence[int] = RING_RADII_KM
) -> DataFrame:
    """Return ``metric, total`` rows of file counts, quality counts and traffic per airport radius.

    A single pass aggregates by address, airport and distance ring; only those counts are
    checkpointed.
    """
    candidates = with_candidate_airports(
        _explode_states(documents), airports, max(radii_km), "NOT on_ground"
    )
    grouped = candidates.groupBy(
        "icao24", "airport", *alias_exprs(distance_km=smallest_ring(radii_km))
    )
    agg_exprs = _partial_agg_exprs(QUALITY_COUNTERS, counted="is_first")
    counts = checkpoint(grouped.agg(*alias_exprs(matches="count(*)", **agg_exprs)))
    ring_counts = ring_totals(
        with_expr_columns(counts, records="matches"), airports, radii_km
    ).selectExpr("concat('within_', radius_km, '_km_', airport)", "records")
    return (
        _sum_partial_counts(counts, QUALITY_COUNTERS)
        .unpivot([], None, "metric", "total")
        .union(ring_counts)
    )


def audit_files(documents: DataFrame) -> DataFrame:
    """Assign each file the first matching status: unreadable, repeated, miscounted, empty or sound.

    A file is ``repeated`` if it duplicates the body of a file whose name sorts earlier. Bodies are
    compared by SHA-256 digest to avoid shuffling the text.
    """
    files = parse_polls(
        with_expr_columns(documents, digest="sha2(body, 256)")
    ).selectExpr(
        "file_name",
        "digest",
        "readable",
        "snapshot_time",
        "aircraft_count AS declared_count",
        "bigint(array_size(states)) AS listed_count",
        "unix_seconds(captured_at) - snapshot_time AS lag_seconds",
    )
    files = with_group_totals(
        checkpoint(files), ["digest"], ["file_name"], original="min(file_name)"
    )
    status_expr = """
        CASE WHEN NOT readable THEN 'unreadable'
             WHEN original < file_name THEN 'repeated'
             WHEN NOT declared_count <=> listed_count THEN 'miscounted'
             WHEN listed_count = 0 THEN 'empty'
             ELSE 'sound' END AS status"""
    return files.selectExpr(
        "file_name",
        status_expr,
        "snapshot_time",
        "declared_count",
        "listed_count",
        "lag_seconds",
    )


def profile_schema_drift(documents: DataFrame) -> DataFrame:
    """Return counts and first and last seen times for each state field in the readable files."""
    polls = parse_polls(documents, MapType(StringType(), StringType()))
    entries = polls.selectExpr("file_name", "snapshot_time", "explode(states) AS state")
    fields = entries.selectExpr("*", "posexplode_outer(state) AS (place, field, value)")
    # Each entry yields exactly one row whose position is 0 or null, even if it has no fields.
    counts = checkpoint(
        fields.groupBy("field").agg(
            *alias_exprs(
                files="count(DISTINCT file_name)",
                entries="count(*)",
                null_entries="count_if(value IS NULL)",
                first_time="min(snapshot_time)",
                last_time="max(snapshot_time)",
                opened_entries="count_if(coalesce(place, 0) = 0)",
            )
        )
    )
    total_entries = counts.selectExpr("sum(opened_entries)").scalar()
    return (
        counts.filter("field IS NOT NULL")
        .withColumn("all_entries", total_entries)
        .selectExpr(
            "field",
            "files",
            "entries",
            "null_entries",
            "all_entries - entries AS absent_entries",
            "first_time",
            "last_time",
        )
    )
