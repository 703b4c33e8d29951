"""Shard a corpus so that the largest shard is as small as possible, using only built-in functions.

Groups of rows that must stay together are ordered by hash and assigned cumulative size offsets.
Each shard is a contiguous range of offsets. The minimum feasible shard capacity is found by binary
search with a greedy feasibility check.

The search avoids collecting all groups to the driver. It allows a boundary anywhere except inside
the groups fetched so far, which gives a lower bound on the capacity. It then fetches the groups
near its boundaries and repeats until every boundary falls between groups, so the result is exact.
"""

from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, pmod, xxhash64

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import (
    FRAME_TO_PREVIOUS_ROW,
    with_expr_columns,
    alias_exprs,
)
from shortfinal.llm.columns import nest_input_columns, restore_input_columns
from shortfinal.operators.ordered import SUM, with_running_aggregates

# Each group is salted into at most this many buckets for row numbering.
NUM_SALT_BUCKETS = 256
GROUPS_PER_BOUNDARY = 256


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    groups_per_cut: int = GROUPS_PER_BOUNDARY,
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``) and ``slot`` (consecutive from 0 within each shard).

    Rows with the same ``group_key``, including null, share a shard and have adjacent slots. A
    ``size`` that is null or below 1 counts as 1. An oversized group gets its own shard, and the
    remaining groups are balanced across the others. With fewer groups than shards, the trailing
    shards are empty. Duplicate rows get separate slots. The result is independent of input order
    and partitioning. ``df`` must have a ``doc_id`` column and is scanned twice.
    """
    keyed_df = nest_input_columns(
        df,
        doc_id=col("doc_id"),
        size=greatest(size.cast("long"), lit(1)),
        key=xxhash64(group_key),
        salt=pmod(F.hash("doc_id"), lit(NUM_SALT_BUCKETS)),
    )
    buckets_df = checkpoint(_with_cumulative_offsets(keyed_df))
    boundaries, row_offsets = _find_exact_boundaries(
        buckets_df.filter("part_start = start"), num_shards, groups_per_cut
    )
    assignments_df = _join_to_shards(buckets_df, boundaries, row_offsets).selectExpr(
        "key", "salt", "shard", "rows_before - first_row AS first_slot"
    )
    slot_expr = (
        "first_slot + row_number() OVER (PARTITION BY key, salt ORDER BY doc_id) - 1"
    )
    return restore_input_columns(
        with_expr_columns(
            keyed_df.join(assignments_df, ["key", "salt"]), slot=slot_expr
        ),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write each shard to a new ``shard=N`` Parquet directory, with file names in slot order.

    Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)


def compute_minimax_boundaries(
    groups: Iterable[tuple[int, int]], total: int, num_shards: int
) -> list[int]:
    """Return the shard start offsets and the end offset, splitting no ``(start, end)`` group.

    Uses the minimum capacity at which greedy packing needs at most ``num_shards`` shards. When
    several boundaries satisfy that capacity, the one closest to an even split is chosen.
    """
    line = _Line(groups, total)
    capacity = 1 + bisect_left(
        range(1, total + 1),
        True,
        key=lambda candidate: line.greedy_cuts(candidate, num_shards)[-1] == total,
    )
    reverse_boundaries = line.mirrored().greedy_cuts(capacity, num_shards)
    boundaries = [0]
    for remaining_shards in range(num_shards, 0, -1):
        target = (
            boundaries[-1]
            + (total - boundaries[-1] + remaining_shards - 1) // remaining_shards
        )
        lower, upper = line.borders_around(target)
        nearest = (
            lower
            if boundaries[-1] < lower and target - lower <= upper - target
            else upper
        )
        min_boundary = total - reverse_boundaries[remaining_shards - 1]
        max_boundary = line.next_cut(boundaries[-1], capacity)
        boundaries.append(min(max(nearest, min_boundary), max_boundary))
    return boundaries


class _Line:
    """The offset range from 0 to ``total``, with the group intervals that must not be split."""

    def __init__(self, groups: Iterable[tuple[int, int]], total: int) -> None:
        self.groups, self.total = sorted(groups), total

    def mirrored(self) -> "_Line":
        """Return a reversed copy, with offsets measured from the end."""
        return _Line(
            ((self.total - end, self.total - start) for start, end in self.groups),
            self.total,
        )

    def borders_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid boundary on each side; both are ``offset`` if it is valid."""
        index = bisect_left(self.groups, (offset,))
        if index and offset < self.groups[index - 1][1]:
            return self.groups[index - 1]
        return offset, offset

    def next_cut(self, start: int, capacity: int) -> int:
        """Return the end of the largest shard that fits at ``start``, taking at least one group."""
        lower, upper = self.borders_around(min(start + capacity, self.total))
        return lower if lower > start else upper

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return the boundaries from greedily filling each shard up to ``capacity``."""
        boundaries = [0]
        for _ in range(num_shards):
            boundaries.append(self.next_cut(boundaries[-1], capacity))
        return boundaries


def _with_cumulative_offsets(keyed_df: DataFrame) -> DataFrame:
    """Return each salt bucket with its size and row offsets, and its group's ``start, end``."""
    buckets_df = keyed_df.groupBy("key", "salt").agg(
        *alias_exprs(size="sum(size)", members="count(*)")
    )
    cumulative_df = with_running_aggregates(
        buckets_df,
        [],
        ["shiftright(key, 54)", "shiftright(key, 44)"],
        ["key", "salt"],
        SUM,
        FRAME_TO_PREVIOUS_ROW,
        part_start="size",
        rows_before="members",
    )
    return with_expr_columns(
        cumulative_df,
        start="min(part_start) OVER (PARTITION BY key)",
        end="max(part_start + size) OVER (PARTITION BY key)",
    ).drop("size", "members")


def _find_exact_boundaries(
    groups_df: DataFrame, num_shards: int, groups_per_cut: int
) -> tuple[list[int], list[int]]:
    """Return boundaries and row offsets. Each pass fetches up to ``groups_per_cut`` groups per shard."""
    groups_df = groups_df.select("start", "end", "rows_before")
    total, num_groups = groups_df.selectExpr(
        "coalesce(max(end), 0)", "count(*)"
    ).first()
    # Limit the search radius; otherwise every partition would send its own nearest groups.
    search_radius = total * groups_per_cut // (num_groups + 1)
    # Fetch the largest groups first, since each may need its own shard.
    fetched_rows = groups_df.orderBy(expr("start - end"), "start").take(num_shards)
    known_groups: dict[int, tuple[int, int]] = {}
    while True:
        known_groups.update(
            {row.start: (row.end, row.rows_before) for row in fetched_rows}
        )
        boundaries = compute_minimax_boundaries(
            ((start, end) for start, (end, _) in known_groups.items()),
            total,
            num_shards,
        )
        starts = [boundary for boundary in boundaries if boundary < total]
        if all(start in known_groups for start in starts):
            return boundaries, [known_groups[start][1] for start in starts]
        distance = expr("least(start - shard_start, shard_end - end)")
        nearby_df = _join_to_shards(groups_df, boundaries, [0] * num_shards).filter(
            distance <= search_radius
        )
        fetched_rows = nearby_df.orderBy(distance, "start").take(
            num_shards * max(3, groups_per_cut)
        )


def _join_to_shards(
    df: DataFrame, boundaries: list[int], row_offsets: list[int]
) -> DataFrame:
    """Join each row to the shard containing its ``start``, using a binned range join.

    Bins are as wide as the mean shard, so the broadcast side has at most two rows per shard.
    """
    bin_width = boundaries[-1] // (len(boundaries) - 1) + 1
    shard_bins = [
        f"({bin_id}L, {shard}, {start}L, {end}L, {row_offset}L)"
        for shard, (start, end, row_offset) in enumerate(
            zip(boundaries, boundaries[1:], row_offsets or [0])
        )
        for bin_id in range(start // bin_width, end // bin_width + 1)
    ]
    lookup_df = df.sparkSession.sql(
        f"VALUES {', '.join(shard_bins)} AS shards(stretch, shard, shard_start, shard_end, first_row)"
    )
    joined_df = with_expr_columns(df, stretch=f"start DIV {bin_width}").join(
        broadcast(lookup_df), "stretch"
    )
    return joined_df.filter("start >= shard_start AND start < shard_end")
