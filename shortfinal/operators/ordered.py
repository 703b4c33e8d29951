"""Window functions for skewed keys that are too large for one task.

A standard window sends all rows of a key to one task, and a single transponder address or airport
can account for a third of the data. These operators split each key into ordered *slices*, process
each slice separately, and pass only one or two rows per slice through the window over the full key.

A slice is defined by a numeric SQL expression that must be non-decreasing in the sort order.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shortfinal.cluster import spread
from shortfinal.functions.expressions import (
    FRAME_TO_PREVIOUS_ROW,
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    alias_exprs,
    over,
    struct_of,
)


class Fold(NamedTuple):
    """An aggregate function and a SQL template that merges two partial results, ignoring nulls."""

    aggregate: str
    merge: str


SUM = Fold("sum", "coalesce({0}, 0) + coalesce({1}, 0)")
MAX = Fold("max", "greatest({0}, {1})")
MIN = Fold("min", "least({0}, {1})")


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    slice_by: str,
    order: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous`` (lag) and ``following`` (lead) structs containing the given columns.

    A struct is null where the key has no such row. The sort order must have no ties. All rows are
    shuffled once; only the first and last row of each slice are shuffled again.
    """
    shift_specs = {"previous": ("lag", previous), "following": ("lead", following)}
    shift_exprs = {
        name: f"{func}({struct_of(columns) if columns else 'true'})"
        for name, (func, columns) in shift_specs.items()
    }
    slice_window = over(["_slice", *keys], order)
    key_window = over(keys, order)
    is_boundary = "previous IS NULL OR following IS NULL"

    sliced = with_expr_columns(rows, _slice=slice_by)
    shifted = with_expr_columns(
        sliced, **{name: f"{expr} {slice_window}" for name, expr in shift_exprs.items()}
    )
    boundary_rows = with_expr_columns(
        shifted.filter(is_boundary),
        **{
            name: f"coalesce({name}, {expr} {key_window})"
            for name, expr in shift_exprs.items()
        },
    )
    unused_cols = [name for name, (_, columns) in shift_specs.items() if not columns]
    return (
        shifted.filter(f"NOT ({is_boundary})")
        .union(boundary_rows)
        .drop("_slice", *unused_cols)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    slices: Sequence[str],
    order: Sequence[str],
    fold: Fold,
    frame: str = FRAME_TO_CURRENT_ROW,
    **value_exprs: str,
) -> DataFrame:
    """Add running aggregates per key over ``FRAME_TO_CURRENT_ROW`` or ``FRAME_TO_PREVIOUS_ROW``.

    ``slices`` are ordered coarse to fine; pass several if a key could have too many fine slices.
    Keys must not be null. ``rows`` is read twice, so pass a scan or a checkpoint.
    """
    # With non-nullable join keys, Spark adds no null filters and can reuse the per-slice totals.
    levels = {
        f"_slice{depth}": f"coalesce({expr}, 0)" for depth, expr in enumerate(slices)
    }
    sliced = with_expr_columns(rows, **levels, **value_exprs)
    return _accumulate(
        sliced, keys, [*levels], order, fold, [*value_exprs], frame
    ).drop(*levels)


def _accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    order: Sequence[str],
    fold: Fold,
    columns: Sequence[str],
    frame: str,
    are_totals: bool = False,
) -> DataFrame:
    partition_keys = [*reversed(levels), *keys]
    local_exprs = {
        name: f"{fold.aggregate}({name}) {over(partition_keys, order, frame)}"
        for name in columns
    }
    if not levels:
        return with_expr_columns(rows, **local_exprs)
    total_exprs = {f"_carried_{name}": f"{fold.aggregate}({name})" for name in columns}
    totals = rows.groupBy(*partition_keys).agg(*alias_exprs(**total_exprs))
    preceding_totals = _accumulate(
        totals,
        keys,
        levels[:-1],
        levels[-1:],
        fold,
        [*total_exprs],
        FRAME_TO_PREVIOUS_ROW,
        are_totals=True,
    )
    merged_exprs = {
        name: fold.merge.format(f"_carried_{name}", local_exprs[name])
        for name in columns
    }
    partitioned = rows if are_totals else spread(rows, partition_keys)
    return with_expr_columns(
        partitioned.join(preceding_totals, partition_keys), **merged_exprs
    ).drop(*total_exprs)
