"""Exact maximum inner product search using columnar branch-and-bound.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks is
searched independently, so neither side is broadcast. Within a block, candidates are stored by
dimension. Scores are accumulated over successive chunks of dimensions, and a candidate is pruned
as soon as the upper bound on its final score falls outside the top k (de Vries et
al., "Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

BLOCK_VALUES = 4_000_000
DIMENSIONS_PER_STEP = 16
QUERIES_PER_SCAN = 16

_MAX_SCORE = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance that covers floating-point rounding error in the bounds.
_BOUND_TOLERANCE = 1e-9


def quantize(embedding: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Return null if any is null or non-finite."""
    doubles = transform(embedding, lambda x: x.cast("double"))
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    values_per_block: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``, an array of integers. Ties go to the smaller id,
    and candidates with the query's own id are excluded. Rows with a null id, vector or component
    are ignored. Shorter vectors are zero-padded. Duplicate candidates can occupy several ranks;
    queries are deduplicated, and those with the same id share one ranking. Scores are clamped to
    the range of ``long``. Each block holds about ``values_per_block`` components.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = _compute_num_blocks(queries, values_per_block)
    num_candidate_blocks = max(
        _compute_num_blocks(candidates, values_per_block),
        parallelism // num_query_blocks,
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    query_blocks_df = queries.distinct().select(
        "*",
        _hash_block_id(num_query_blocks).alias("row"),
        _explode_block_ids(num_candidate_blocks).alias("column"),
    )
    candidate_blocks_df = _prune_duplicate_candidates(candidates, k).select(
        "*",
        _explode_block_ids(num_query_blocks).alias("row"),
        _hash_block_id(num_candidate_blocks).alias("column"),
    )
    matches_df = (
        query_blocks_df.groupBy("row", "column")
        .cogroup(candidate_blocks_df.groupBy("row", "column"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<long>")
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)"
    )


def _prune_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Drop duplicates of a vector that cannot reach the top ``k`` for any query.

    Keeps the ``k`` smallest ids, plus one in case a query's own id is excluded, each at most ``k``
    times. Ids are counted rather than rows, because a query excludes every row with its id.
    """
    id_rank = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    counts_df = candidates.groupBy("vec_id", "embedding").count()
    smallest_ids_df = counts_df.withColumn("place", id_rank).filter(
        col("place") <= k + 1
    )
    repeated_ids = array_repeat("vec_id", least("count", lit(k)).cast("int"))
    return smallest_ids_df.select(explode(repeated_ids).alias("vec_id"), "embedding")


def _compute_num_blocks(vectors: DataFrame, values_per_block: int) -> int:
    num_rows, num_dimensions = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    return max(1, math.ceil(num_rows * (num_dimensions or 1) / values_per_block))


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


class _VerticalLayout:
    """Vectors sorted by id, stored as one contiguous array per step (a chunk of dimensions).

    ``remaining[s]`` is the L2 norm of each vector over the dimensions from step ``s`` onward.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, dimensions: np.ndarray
    ) -> None:
        self.ids, self.exact = ids, vectors
        self.steps = [
            np.ascontiguousarray(
                vectors[:, dimensions[start : start + DIMENSIONS_PER_STEP]].T, float
            )
            for start in range(0, len(dimensions), DIMENSIONS_PER_STEP)
        ]
        squared_norms = [np.square(step).sum(axis=0) for step in self.steps] + [
            np.zeros(len(ids))
        ]
        self.remaining = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(query_block) and len(candidate_block):
        queries, candidates = _build_vertical_layouts(query_block, candidate_block)
        for start in range(0, len(query_block), QUERIES_PER_SCAN):
            group = slice(start, start + QUERIES_PER_SCAN)
            scores, indices = _search_query_group(queries, group, candidates, k)
            query_indices, ranks = np.nonzero(scores != _NO_SCORE)
            top_ids = candidates.ids[indices[query_indices, ranks]]
            matches.append(
                np.array(
                    [
                        queries.ids[group][query_indices],
                        top_ids,
                        scores[query_indices, ranks],
                    ]
                )
            )
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _build_vertical_layouts(*blocks: pa.Table) -> list[_VerticalLayout]:
    """Build a layout per block, with the highest-energy dimensions first to tighten bounds early."""
    tables = [block.sort_by("vec_id") for block in blocks]
    embedding_arrays = [table["embedding"].combine_chunks() for table in tables]
    lengths = [embeddings.value_lengths().to_numpy() for embeddings in embedding_arrays]
    num_dimensions = max(1, *map(np.max, lengths))
    matrices = [
        np.zeros((len(embeddings), num_dimensions), np.int64)
        for embeddings in embedding_arrays
    ]
    for matrix, embeddings, row_lengths in zip(matrices, embedding_arrays, lengths):
        matrix[np.arange(num_dimensions) < row_lengths[:, None]] = (
            embeddings.flatten().to_numpy()
        )
    energy = np.prod(
        [np.square(matrix, dtype=float).sum(axis=0) for matrix in matrices], axis=0
    )
    dimension_order = np.argsort(-energy)
    return [
        _VerticalLayout(t["vec_id"].to_numpy(), matrix, dimension_order)
        for t, matrix in zip(tables, matrices)
    ]


def _search_query_group(
    queries: _VerticalLayout, group: slice, candidates: _VerticalLayout, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` scores and their candidate indices for each query in the group."""
    query_ids = queries.ids[group, None]
    scores = np.full((len(query_ids), k), _NO_SCORE)
    indices = np.zeros_like(scores)
    tolerance = (
        _BOUND_TOLERANCE * queries.remaining[0, group] * candidates.remaining[0].max()
    )
    for active_indices in _iter_growing_ranges(len(candidates.ids), 8 * k):
        thresholds = np.where(
            scores[:, -1] == _NO_SCORE, -np.inf, scores[:, -1] - tolerance
        )
        partial_scores = np.zeros((len(query_ids), len(active_indices)))
        for step, (query_chunk, candidate_chunk) in enumerate(
            zip(queries.steps, candidates.steps), 1
        ):
            partial_scores += query_chunk[:, group].T @ candidate_chunk.take(
                active_indices, axis=1
            )
            residual_bounds = np.outer(
                queries.remaining[step, group],
                candidates.remaining[step, active_indices],
            )
            keep_mask = (partial_scores + residual_bounds >= thresholds[:, None]).any(
                axis=0
            )
            active_indices = active_indices[keep_mask]
            partial_scores = partial_scores.compress(keep_mask, axis=1)

        exact_scores = queries.exact[group] @ candidates.exact[active_indices].T
        overflowed = np.abs(partial_scores) >= float(_MAX_SCORE)
        exact_scores[overflowed] = np.where(
            partial_scores[overflowed] > 0, _MAX_SCORE, -_MAX_SCORE
        )
        exact_scores[query_ids == candidates.ids[active_indices]] = _NO_SCORE
        scores = np.hstack([scores, exact_scores])
        indices = np.hstack(
            [indices, np.broadcast_to(active_indices, exact_scores.shape)]
        )
        top_k = np.argsort(~scores, axis=1, kind="stable")[:, :k]
        scores = np.take_along_axis(scores, top_k, 1)
        indices = np.take_along_axis(indices, top_k, 1)
    return scores, indices


def _iter_growing_ranges(count: int, size: int) -> Iterator[np.ndarray]:
    """Yield small index ranges first to set pruning thresholds, then ones sized to the CPU cache."""
    start = 0
    while start < count:
        yield np.arange(start, min(start + size, count))
        start, size = start + size, min(4 * size, 4096)
