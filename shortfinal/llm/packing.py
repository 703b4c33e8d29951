"""Pack document pieces into as few training sequences as possible, without splitting them.

A single bin packing plan is computed for the whole corpus from its length histogram alone.
Each piece is then numbered among the pieces of the same length, and that number is used to look up
its position in the plan.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import FRAME_TO_PREVIOUS_ROW, with_expr_columns
from shortfinal.llm.columns import nest_input_columns, restore_input_columns
from shortfinal.llm.packing_plan import NUM_SIZE_GROUPS, Bins, plan_bins
from shortfinal.operators.ordered import SUM, with_running_aggregates

# Pieces of the same length are numbered in hash slices of roughly this many rows.
PIECES_PER_SLICE = 256
SLICES_PER_GROUP = 4096

_PLACEMENT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, num_groups: int = NUM_SIZE_GROUPS
) -> DataFrame:
    """Add ``sequence_id``, consecutive from 0, and ``offset`` to rows that have a ``length``.

    Pieces within a sequence are contiguous from offset 0. Duplicate rows each get their own
    position. Pieces of equal length are assigned in pseudo-random order, so that adjacent input
    rows, such as two epochs of one document, rarely share a sequence. The result is deterministic
    for the same input and partitioning. Rows with a null or zero length take no space and are
    dropped; a length above ``capacity`` raises ``ValueError``.

    ``pieces_df`` is computed once and checkpointed, so select only the columns that you need.
    """
    spark = pieces_df.sparkSession
    row_hash = xxhash64(monotonically_increasing_id())
    non_empty_df = pieces_df.filter(col("length") > 0)
    keyed_df = checkpoint(
        nest_input_columns(
            non_empty_df, length=col("length").cast("long"), ticket=row_hash
        )
    )

    # The collect is bounded: at most one row per valid length, plus one for all oversized lengths.
    histogram = dict(
        keyed_df.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    placement_table = _build_placement_table(plan_bins(histogram, capacity, num_groups))

    slice_counts = ", ".join(
        str(histogram.get(n, 0) // PIECES_PER_SLICE + 1) for n in range(capacity + 1)
    )
    sliced_df = with_expr_columns(
        keyed_df, slice=f"pmod(ticket, array({slice_counts})[int(length)])"
    )
    levels = [f"slice DIV {SLICES_PER_GROUP}", "slice"]
    numbered_df = with_running_aggregates(
        sliced_df,
        ["length"],
        levels,
        ["ticket"],
        SUM,
        FRAME_TO_PREVIOUS_ROW,
        number="1",
    )

    # Safe to broadcast: the plan has a few rows per length and group, regardless of the piece count.
    placed_df = numbered_df.join(
        broadcast(spark.createDataFrame(placement_table)), "length"
    )
    placed_df = with_expr_columns(
        placed_df.filter("number >= first_number AND number < end_number"),
        sequence_id="first_sequence + (number - first_number) DIV per_sequence",
        offset="first_offset + (number - first_number) % per_sequence * length",
    )
    return restore_input_columns(placed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_documents`` rows by sequence: ``sequence_id, ids, offsets, doc_ids``.

    ``offsets`` and ``doc_ids`` mark the piece boundaries, so a trainer can build its attention mask.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


def _build_placement_table(plan: list[Bins]) -> pa.Table:
    """Build a lookup table from length and piece number range to sequence and offset."""
    rows = []
    next_number = Counter()
    next_sequence_id = 0
    for count, contents in plan:
        offset = 0
        for length, per_sequence in sorted(contents.items(), reverse=True):
            first_number = next_number[length]
            next_number[length] += count * per_sequence
            rows.append(
                (
                    length,
                    first_number,
                    next_number[length],
                    per_sequence,
                    next_sequence_id,
                    offset,
                )
            )
            offset += length * per_sequence
        next_sequence_id += count
    schema = pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_COLUMNS, row)) for row in rows], schema
    )
