"""Link 64-bit fingerprints within a given Hamming distance using multi-index hashing.

The bits are split into segments, with radii chosen so that two fingerprints within the distance
must be within the radius of some segment (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). Each fingerprint probes the small Hamming ball around each of its
segments, and the full distance of every candidate is verified. There are no false negatives.

The balls are enumerated inside tasks, not shuffled. Each probe in a ball of radius r flips bits in
at most r parts of its segment and leaves the others fixed, so fingerprints only need to be grouped
once for each choice of fixed parts. Smaller parts leave more bits fixed, and so partition a larger
corpus into hash buckets (cells) of the same size. At distance 4, each fingerprint is replicated five
times for up to half a billion fingerprints, and eight times for up to about a hundred billion.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil

from shortfinal.functions.expressions import with_expr_columns
from shortfinal.operators.components import union_components

BLOCK_ROWS = 1_000_000
MAX_CELLS = 2**16


class IndexTable(NamedTuple):
    """Bit masks for one index table: its segment, the fixed bits and the bit flips to probe."""

    segment: int
    intact: int
    flips: list[int]


def build_index_tables(
    max_distance: int, segments: int, cells: int = 1
) -> list[IndexTable]:
    """Build index tables that together probe every flip in each segment's Hamming ball exactly once.

    Each table fixes enough bits to distinguish ``cells`` hash buckets, as far as its segment allows.
    """
    segments = min(segments, max_distance + 1)
    radii = [
        len(chunk) - 1 for chunk in np.array_split(range(max_distance + 1), segments)
    ]
    tables = []
    for bits, radius in zip(np.array_split(range(64), segments), radii):
        ball = [
            _bit_mask(flipped)
            for n in range(radius + 1)
            for flipped in combinations(bits, n)
        ]
        for flipped_parts in combinations(_parts(bits, radius, cells), radius):
            fixed_mask = _bit_mask(bits) - sum(flipped_parts)
            tables.append(
                IndexTable(
                    _bit_mask(bits),
                    fixed_mask,
                    [flip for flip in ball if not flip & fixed_mask],
                )
            )
            ball = [flip for flip in ball if flip & fixed_mask]
    return tables


def link_fingerprints(
    unique_fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    block_rows: int = BLOCK_ROWS,
    cells: int | None = None,
) -> DataFrame:
    """Return ``fingerprint, linked`` edges that connect fingerprints within ``max_distance``.

    The edges form the same connected components as the full set of matching pairs.
    ``unique_fingerprints`` must contain each ``fingerprint`` once, and should be persisted because
    it is read three times. Each task returns a spanning forest of its matches, so the edge count
    of a dense cluster is linear in its size. Each cell is hash-partitioned into two or more blocks
    of at most about ``block_rows`` rows, and each pair of blocks is searched independently.

    By default, the segment width is about log2 of the row count, which keeps random collisions
    rare, and ``cells`` is chosen so that each cell holds about half a block. Neither setting
    affects the connected components.
    """
    count = unique_fingerprints.count()
    if segments is None:
        segments = int(np.clip(round(64 / math.log2(count + 2)), 2, 3))
    parallelism = unique_fingerprints.sparkSession.sparkContext.defaultParallelism
    cells = min(MAX_CELLS, cells or max(parallelism, 2 * count // block_rows))
    tables = build_index_tables(max_distance, segments, cells)

    fixed_masks = (
        np.array([table.intact for table in tables], np.uint64).view(np.int64).tolist()
    )
    cell_exprs = ", ".join(
        f"pmod(xxhash64(fingerprint & {mask}L), {cells})" for mask in fixed_masks
    )
    replicated = unique_fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({cell_exprs})) AS (table, cell)"
    )
    # Small enough to broadcast: at most MAX_CELLS rows per index table.
    block_counts = replicated.groupBy("table", "cell").agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    salted = replicated.join(
        broadcast(block_counts.filter("blocks > 2")), ["table", "cell"], "left"
    )
    salted = with_expr_columns(salted, blocks="coalesce(blocks, 2)")
    salted = with_expr_columns(salted, own="pmod(hash(fingerprint), blocks)")
    paired = with_expr_columns(
        salted, other="explode(array_remove(sequence(0L, blocks - 1), own))"
    ).selectExpr(
        "table",
        "cell",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "fingerprint",
    )

    def link_block_pair(key: tuple, group: pa.Table) -> pa.Table:
        fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
        edges = _spanning_forest(fingerprints, tables[key[0].as_py()], max_distance)
        return pa.table(list(edges.view(np.int64)), names=["fingerprint", "linked"])

    block_pairs = paired.groupBy("table", "cell", "low", "high")
    return block_pairs.applyInArrow(link_block_pair, "fingerprint long, linked long")


def _bit_mask(bits: Iterable[int]) -> int:
    return sum(1 << int(bit) for bit in bits)


def _parts(bits: np.ndarray, radius: int, cells: int) -> list[int]:
    """Split a segment into as few parts as possible and return their bit masks.

    Where the segment allows, excluding any ``radius`` parts leaves enough bits for ``cells`` values.
    """
    splits = [np.array_split(bits, count) for count in range(radius + 1, len(bits) + 1)]
    valid_splits = (
        parts for parts in splits if 2 ** sum(map(len, parts[radius:])) >= cells
    )
    return [_bit_mask(part) for part in next(valid_splits, splits[-1])]


def _spanning_forest(
    fingerprints: np.ndarray, table: IndexTable, max_distance: int
) -> np.ndarray:
    """Return the spanning forest's edges as a ``(2, n_edges)`` array of fingerprints.

    Verified pairs are buffered and merged whenever the buffer exceeds the input size.
    """
    fingerprints = fingerprints[np.argsort(fingerprints & np.uint64(table.segment))]
    indices = np.arange(len(fingerprints))
    root = indices.copy()
    pending = [np.empty((2, 0), np.intp)]
    pending_size = 0
    for query_idx, candidate_idx in _iter_candidate_pairs(
        fingerprints & np.uint64(table.segment), table.flips
    ):
        within_distance = (
            np.bitwise_count(fingerprints[query_idx] ^ fingerprints[candidate_idx])
            <= max_distance
        )
        pairs = root[[query_idx[within_distance], candidate_idx[within_distance]]]
        pending.append(pairs[:, pairs[0] != pairs[1]])
        pending_size += pending[-1].shape[1] + 1
        if pending_size > len(indices):
            root = union_components(root, *np.hstack(pending))
            pending = pending[:1]
            pending_size = 0
    root = union_components(root, *np.hstack(pending))
    has_parent = root != indices
    return np.array([fingerprints[has_parent], fingerprints[root[has_parent]]])


def _iter_candidate_pairs(
    keys: np.ndarray, flips: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose keys differ by one of the flip masks.

    ``keys`` must be sorted. Each batch contains at most one pair per query index.
    """
    for flip in flips:
        probes = keys ^ np.uint64(flip)
        query_idx = np.flatnonzero(probes >= keys)
        candidate_idx = (
            np.searchsorted(keys, probes[query_idx]) if flip else query_idx + 1
        )
        while len(query_idx):
            is_match = (candidate_idx < len(keys)) & (
                keys.take(candidate_idx, mode="clip") == probes[query_idx]
            )
            query_idx = query_idx[is_match]
            candidate_idx = candidate_idx[is_match]
            yield query_idx, candidate_idx
            candidate_idx = candidate_idx + 1
