"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shortfinal.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    double,
    alias_exprs,
    over,
    struct_of,
)

# Buckets are log-scaled, so the number of buckets is bounded for any range of doubles.
_VALUE_BUCKET = "floor(signum(value) * log1p(least(abs(value), 1e300)) * 512)"


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_expr: str, **quantiles: float
) -> DataFrame:
    """Return one row per group that has a non-null value, with one column per named quantile.

    For ``n`` sorted values, quantile ``p`` is at zero-based rank ``p * (n - 1)``, with linear
    interpolation. Spark's ``percentile`` holds a group's distinct values in one task's memory.
    This function first counts values in narrow buckets, then sorts only the few buckets that
    contain a target rank. Keys may be null.
    """
    counts = (
        rows.selectExpr(
            f"{struct_of(keys)} AS group_key", f"double({value_expr}) AS value"
        )
        .filter("value IS NOT NULL")
        .groupBy("group_key", "value")
        .agg(*alias_exprs(copies="count(*)"))
    )
    counts = with_expr_columns(counts, band=_VALUE_BUCKET)
    target_ranks = {
        name: f"({double(quantile)} * (total - 1))"
        for name, quantile in quantiles.items()
    }

    buckets = with_expr_columns(
        counts.groupBy("group_key", "band").agg(*alias_exprs(band_size="sum(copies)")),
        band_start=f"sum(band_size) {over(['group_key'], ['band'], FRAME_TO_CURRENT_ROW)} - band_size",
        total=f"sum(band_size) {over(['group_key'])}",
    )
    contains_target_rank = " OR ".join(
        f"(ceil({rank}) >= band_start AND floor({rank}) < band_start + band_size)"
        for rank in target_ranks.values()
    )
    bucket_window = over(["group_key", "band"], ["value"], FRAME_TO_CURRENT_ROW)
    ranked = with_expr_columns(
        counts.join(buckets.filter(contains_target_rank), ["group_key", "band"]),
        last_place=f"band_start + sum(copies) {bucket_window} - 1",
    )

    def interpolate(rank: str) -> str:
        lower = f"min(value) FILTER (WHERE last_place >= floor({rank}))"
        upper = f"min(value) FILTER (WHERE last_place >= ceil({rank}))"
        return f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})"

    columns = alias_exprs(
        **{name: interpolate(rank) for name, rank in target_ranks.items()}
    )
    return (
        ranked.groupBy("group_key").agg(*columns).selectExpr("group_key.*", *quantiles)
    )
