"""Resample sources to target mixture weights, favouring higher-quality documents.

Each source first contributes as many full epochs as fit its target. The rest is a weighted sample
without replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006):
each document gets an exponential random key divided by its quality, and documents are selected in
key order until the prefix sum of their sizes reaches the remainder.

To avoid sorting an entire source, keys are bucketed into narrow ranges (bands). Prefix sums run
over the band totals, and only the cutoff band, where a source's budget runs out, is sorted row by
row. All other documents are selected within their partitions, so their texts are never shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    map_from_arrays,
    nanvl,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    FRAME_TO_PREVIOUS_ROW,
    with_expr_columns,
    alias_exprs,
    over,
)
from shortfinal.llm.columns import (
    nest_input_columns,
    restore_input_columns,
    with_struct_fields,
)
from shortfinal.llm.text_statistics import SYMBOLS
from shortfinal.llm.texts import (
    is_one_of,
    is_space,
    map_texts,
    raw_bytes,
    struct_array,
    segment_sums,
)
from shortfinal.operators.ordered import SUM, with_running_aggregates

Weights = Mapping[str | None, float] | Sequence[float]

MIN_QUALITY = 1e-9
# The largest band holds about 1/16,000 of a source's documents.
BANDS_PER_DOUBLING = 4096
BANDS_PER_GROUP = 64


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count) and a cheap ``quality`` heuristic for corpora without scores.

    Quality is 1 for plain prose and decreases with the symbols and exclamation marks per word.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        data, offsets = raw_bytes(texts)
        space_mask = is_space(data)
        after_space = np.concatenate([[True], space_mask])
        after_space[offsets] = True
        word_counts = segment_sums(after_space[:-1] & ~space_mask, offsets)
        symbol_counts = segment_sums(is_one_of(data, SYMBOLS + b"!"), offsets)
        return struct_array(
            size=word_counts,
            quality=1 / (1 + 10 * symbol_counts / np.maximum(word_counts, 1)),
        )

    return with_struct_fields(
        docs, map_texts("text", "size long, quality double", compute_metrics)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and the document's ``copies`` in the mix.

    ``docs`` must have ``doc_id, source, size, quality``, and is scanned three times. ``weights`` is
    either a mapping from source to weight (zero if omitted) or a list cycled over the sources in
    code point order. Null counts as a source and sorts last. The budget, ``budget_share`` times the
    total size, is split among the sources by weight. Each target is capped at ``max_epochs`` times
    its source's size; the excess is redistributed to the other sources.

    Documents are never split, so a source misses its target by at most half a document. A null
    size counts as zero, and a null, NaN or non-positive quality as ``MIN_QUALITY``. Duplicate rows
    are separate documents, sampled consecutively. The result is deterministic for a given seed,
    regardless of input order or partitioning.
    """
    size = greatest(col("size").cast("long"), lit(0))
    quality = greatest(nanvl(col("quality").cast("double"), lit(0.0)), lit(MIN_QUALITY))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 12) + 0.5
    ) / 2.0**52
    # Wrap the source in a struct to get a null-safe join and grouping key.
    keyed_df = nest_input_columns(
        docs, pool=struct("source"), size=size, key=-log(uniform) / quality
    )
    keyed_df = with_expr_columns(
        keyed_df, band=f"floor(log2(key + 1e-300) * {BANDS_PER_DOUBLING})"
    )

    bands_df = checkpoint(
        keyed_df.groupBy("pool", "band").agg(*alias_exprs(size="sum(size)"))
    )
    targets_df = _allocate_source_targets(bands_df, weights, budget_share, max_epochs)
    joined_df = keyed_df.join(
        broadcast_if_small(checkpoint(_with_cutoff_bands(bands_df, targets_df))), "pool"
    )

    non_cutoff_df = with_expr_columns(
        joined_df.filter("band != last_band"), drawn="band < last_band"
    )
    cutoff_df = _select_by_prefix_sum(joined_df.filter("band = last_band")).select(
        *non_cutoff_df.columns
    )
    mixed_df = with_expr_columns(
        non_cutoff_df.union(cutoff_df), copies="int(epochs) + int(drawn)"
    )
    return restore_input_columns(mixed_df, "source_size", "target", "copies")


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, numbered by ``epoch``."""
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", expr("explode(sequence(0, copies - 1))")
    )


def resample_documents(
    docs: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Resample documents using the ``with_size_and_quality`` metrics, leaving their columns unchanged."""
    nested_df = nest_input_columns(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    mixed_df = mix_sources(
        with_size_and_quality(nested_df), weights, budget_share, max_epochs, seed
    )
    return restore_input_columns(explode_copies(mixed_df))


def _select_by_prefix_sum(df: DataFrame) -> DataFrame:
    """Flag sampled cutoff-band rows by prefix sum. Partition IDs limit skew from duplicate rows."""
    df = checkpoint(with_expr_columns(df, part="spark_partition_id()"))
    cumulative_df = with_running_aggregates(
        df,
        ["pool"],
        ["key", "part"],
        ["size"],
        SUM,
        FRAME_TO_PREVIOUS_ROW,
        spent="size",
    )
    return with_expr_columns(cumulative_df, drawn="spent + size / 2 < left_over")


def _allocate_source_targets(
    bands_df: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget across sources by weighted water-filling, capped at ``max_epochs``.

    Sources are ordered by when they reach their cap. Assuming all earlier sources are capped, the
    remaining budget gives a candidate level for the rest. No candidate exceeds the true level and
    one equals it, so the maximum is used. The windows process only one row per source.
    """
    sources_df = bands_df.groupBy("pool").agg(*alias_exprs(source_size="sum(size)"))
    sources_df = with_expr_columns(
        sources_df.withColumn("weight", _source_weight(weights)),
        most=f"double(source_size * {max_epochs})",
    )
    cap_order = ["try_divide(most, weight) NULLS LAST", "pool"]
    capped_size = f"coalesce(sum(most) {over([], cap_order, FRAME_TO_PREVIOUS_ROW)}, 0)"
    remaining_weight = f"sum(weight) {over([], cap_order, 'ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING')}"
    budget = f"sum(source_size) OVER () * double({budget_share})"
    levels_df = with_expr_columns(
        sources_df, level=f"try_divide({budget} - {capped_size}, {remaining_weight})"
    )
    targets_df = with_expr_columns(
        levels_df, target="least(most, weight * coalesce(max(level) OVER (), 0))"
    )
    targets_df = with_expr_columns(
        targets_df, epochs="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    return targets_df.selectExpr(
        "pool",
        "source_size",
        "target",
        "epochs",
        "target - epochs * source_size AS remainder",
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        source_index = expr("row_number() OVER (ORDER BY pool.source NULLS LAST) - 1")
        return lit([float(weight) for weight in weights])[source_index % len(weights)]
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    names = lit(list(named_weights))
    values = lit(list(named_weights.values()))
    weight_map = map_from_arrays(
        names.cast("array<string>"), values.cast("array<double>")
    )
    source = col("pool.source")
    null_source_weight = when(source.isNull(), float(weights.get(None, 0)))
    return coalesce(null_source_weight, try_element_at(weight_map, source), lit(0.0))


def _with_cutoff_bands(bands_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add each target's cutoff band (``last_band``) and the budget left for it (``left_over``)."""
    band_group = f"floor(band / {BANDS_PER_GROUP})"
    cumulative_df = with_running_aggregates(
        bands_df,
        ["pool"],
        [band_group],
        ["band"],
        SUM,
        FRAME_TO_PREVIOUS_ROW,
        spent="size",
    )
    candidates_df = cumulative_df.join(targets_df, "pool").filter(
        "spent + size >= remainder"
    )
    return candidates_df.groupBy("pool", "source_size", "target", "epochs").agg(
        *alias_exprs(last_band="min(band)", left_over="max(remainder - spent)")
    )
