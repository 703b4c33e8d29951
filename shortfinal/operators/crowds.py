"""Sharding for skewed addresses where even one hour of states is too large for one task.

This happens when thousands of vehicles share an address, or when the same poll was loaded many
times. Partitioning by time alone can't split such an hour, so every state also gets a ``shard``
that encodes its hour and its range within that hour, ordered by time and arrival. An hour without
skew is a single range. ``time_slice`` then assigns separate slices to each shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import with_expr_columns, over
from shortfinal.functions.times import (
    MIN_EPOCH_SECOND,
    HOUR,
    MAX_EPOCH_SECOND,
    floor_to,
)
from shortfinal.settings import DEFAULT_THRESHOLDS

MAX_RANGES = 2**20

# About this many rows are sampled per range, so range sizes vary by about an eighth.
_SAMPLES_PER_RANGE = 64
_HOUR = floor_to(
    f"least(greatest(snapshot_time, {MIN_EPOCH_SECOND}), {MAX_EPOCH_SECOND})", HOUR
)
_SORT_KEY = "struct(snapshot_time, row_seq)"


def compute_skewed_hour_ranges(
    states: DataFrame, max_rows: int = DEFAULT_THRESHOLDS.max_slice_rows
) -> DataFrame:
    """Return ranges of about ``max_rows`` states per skewed hour, omitting each hour's first range.

    Boundaries come from a sample of the key columns, taken by hash so that task retries are
    deterministic. Sampling is safe because the boundaries only affect how work is partitioned.
    """
    sample_modulus = max(1, max_rows // _SAMPLES_PER_RANGE)
    sample = states.filter(f"xxhash64({_SORT_KEY}) % {sample_modulus} = 0").selectExpr(
        "icao24 AS _address", f"{_HOUR} AS _hour", f"{_SORT_KEY} AS _low"
    )
    hour_window = over(["_address", "_hour"], ["_low"])
    samples_per_range = max_rows // sample_modulus
    ranked = with_expr_columns(sample, _before=f"row_number() {hour_window} - 1")
    return ranked.filter(
        f"_before > 0 AND _before % {samples_per_range} = 0"
    ).selectExpr(
        *sample.columns,
        f"lead(_low) {hour_window} AS _high",
        f"_before div {samples_per_range} AS _range",
    )


def shard_skewed_hours(
    states: DataFrame, max_rows: int = DEFAULT_THRESHOLDS.max_slice_rows
) -> DataFrame:
    """Add ``shard``, non-decreasing over each address's states, without shuffling the states."""
    ranges = broadcast_if_small(
        checkpoint(compute_skewed_hour_ranges(states, max_rows))
    )
    join_condition = (
        f"icao24 = _address AND {_HOUR} = _hour "
        f"AND {_SORT_KEY} >= _low AND (_high IS NULL OR {_SORT_KEY} < _high)"
    )
    joined = states.join(ranges, expr(join_condition), "left")
    sharded = with_expr_columns(
        joined, shard=f"{_HOUR} * {MAX_RANGES} + coalesce(_range, 0)"
    )
    return sharded.drop(*ranges.columns)


def shard_columns(states: DataFrame) -> list[str]:
    """Return ``["shard"]`` if that column exists, else an empty list, for use in projections."""
    return ["shard"] if "shard" in states.columns else []


def is_continuation_shard(states: DataFrame) -> str:
    """Return a SQL predicate for whether a state's shard follows another in the same hour."""
    return f"pmod(shard, {MAX_RANGES}) > 0" if shard_columns(states) else "false"


def time_slice(states: DataFrame, seconds: int = HOUR) -> str:
    """Return SQL for a state's slice number, which increases whenever its period or shard does."""
    return (
        f"({' + '.join([floor_to('snapshot_time', seconds), *shard_columns(states)])})"
    )
