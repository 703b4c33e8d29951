"""Approximate nearest neighbours within groups, with a guaranteed error bound.

Each group is indexed by a k-d tree whose leaves are small enough to search exhaustively. A row
first searches its own leaf to get an upper bound on the distance to its neighbours, and then every
other leaf whose bounding box is within that search radius. Candidate lists are never truncated, so
for every row and every rank::

    returned distance <= (1 + epsilon) * true distance

Rows with enough exact duplicates use those as neighbours. The tree keeps only as many duplicates
as any other row could need, which does not affect the returned distances.
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    alias_exprs,
    over,
)

LEAF_SIZE = 2048
# Queries against a leaf are split into batches of about this many times the leaf size.
QUERIES_PER_MEMBER = 8

_PAIRS_SCHEMA = "group_key STRING, id BIGINT, neighbour_id BIGINT, distance DOUBLE"
_OCTILES = "array(0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875)"
_QUERY_BATCH_SIZE = 256


def nearest_neighbours(
    df: DataFrame,
    dimensions: int,
    count: int,
    epsilon: float = 0.1,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per row in its group, or all if there are fewer.

    ``df`` has ``group_key`` (string), ``id`` (unique within its group) and ``vector``, and is read
    twice. The result has ``group_key, id, neighbour_no, neighbour_id, distance``.
    """
    if leaf_size <= count:
        raise ValueError("leaf_size must exceed count")
    axes = range(dimensions)
    vector_keys = ["group_key", "vector"]
    members = with_expr_columns(df, place=f"row_number() {over(vector_keys, ['id'])}")
    members = with_expr_columns(
        members.where(f"place <= {count + 1}"),
        mates=f"collect_list(id) {over(vector_keys)}",
    )
    members = checkpoint(with_expr_columns(members, crowded=f"size(mates) > {count}"))

    duplicate_groups = members.where("crowded AND place = 1").select(
        *vector_keys, "mates"
    )
    duplicate_groups = broadcast_if_small(duplicate_groups)
    duplicate_pairs = (
        with_expr_columns(
            df.join(duplicate_groups, vector_keys), neighbour_id="explode(mates)"
        )
        .where("neighbour_id != id")
        .selectExpr("group_key", "id", "neighbour_id", "0D AS distance")
    )
    leaf_members, levels = _build_tree(members, axes, leaf_size)
    tree_pairs = _search_tree(leaf_members, levels, axes, count, epsilon, leaf_size)

    distance_window = over(["group_key", "id"], ["distance", "neighbour_id"])
    ranked = with_expr_columns(
        duplicate_pairs.union(tree_pairs),
        neighbour_no=f"row_number() {distance_window}",
    )
    return ranked.where(f"neighbour_no <= {count}").selectExpr(
        "group_key",
        "id",
        "bigint(neighbour_no) AS neighbour_no",
        "neighbour_id",
        "distance",
    )


def _array_sql(terms: Iterable[str]) -> str:
    return f"array({', '.join(terms)})"


def _norm_sql(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"


def _build_tree(
    members: DataFrame, axes: range, leaf_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the members with their leaf ``node``, and the node bounding boxes for each level.

    ``bound`` is the bounding box diagonal of the leaf's parent. The parent contains enough
    neighbours even if the member's own leaf does not.
    """
    pending = members.selectExpr(
        "group_key",
        "id",
        "vector",
        "crowded",
        "0L AS parent",
        "0L AS node",
        "0D AS bound",
    )
    levels, leaves = [], []
    while True:
        variances = _array_sql(f"var_pop(vector[{i}])" for i in axes)
        level = pending.groupBy("group_key", "parent", "node").agg(
            *alias_exprs(
                is_leaf=f"count(*) <= {leaf_size}",
                low=_array_sql(f"min(vector[{i}])" for i in axes),
                high=_array_sql(f"max(vector[{i}])" for i in axes),
                axis=f"int(array_position({variances}, array_max({variances}))) - 1",
                cuts=_array_sql(
                    f"percentile_approx(vector[{i}], {_OCTILES}, 100)" for i in axes
                ),
            )
        )
        # Add the midpoint as a split point so that a node splits even if most values are equal.
        level = checkpoint(
            with_expr_columns(
                level, cuts="array_append(cuts[axis], (low[axis] + high[axis]) / 2)"
            )
        )
        levels.append(broadcast_if_small(level))
        joined = pending.join(levels[-1], ["group_key", "parent", "node"])
        leaves.append(joined.where("is_leaf").selectExpr(*pending.columns))
        if level.where("NOT is_leaf").isEmpty():
            return reduce(DataFrame.union, leaves), levels
        children = with_expr_columns(
            joined.where("NOT is_leaf"),
            parent="node",
            node="xxhash64(node, size(filter(cuts, cut -> cut < vector[axis])))",
            bound=_norm_sql(f"high[{i}] - low[{i}]" for i in axes),
        )
        pending = checkpoint(children.selectExpr(*pending.columns))


def _search_tree(
    leaf_members: DataFrame,
    levels: list[DataFrame],
    axes: range,
    count: int,
    epsilon: float,
    leaf_size: int,
) -> DataFrame:
    """Return candidate pairs for members with too few duplicates to supply all their neighbours."""
    queries = leaf_members.where("NOT crowded")
    same_leaf_pairs = _search_leaves(
        with_expr_columns(leaf_members, turn="0"),
        with_expr_columns(queries, turn="0"),
        count,
    )
    if len(levels) == 1:
        return same_leaf_pairs
    same_leaf_pairs = checkpoint(same_leaf_pairs)
    kth_distances = same_leaf_pairs.groupBy("group_key", "id").agg(
        *alias_exprs(farthest=f"IF(count(*) = {count}, max(distance), NULL)")
    )
    frontier = queries.join(kth_distances, ["group_key", "id"], "left").selectExpr(
        "group_key",
        "id",
        "vector",
        "node AS home",
        f"coalesce(farthest / {double(1 + epsilon)}, bound) AS reach",
        "0L AS node",
    )
    box_distance = _norm_sql(
        f"greatest(low[{i}] - vector[{i}], vector[{i}] - high[{i}], 0)" for i in axes
    )
    columns, cross_leaf_queries = frontier.columns, []
    for level in levels[1:]:
        candidate_nodes = (
            frontier.withColumnRenamed("node", "parent")
            .join(level, ["group_key", "parent"])
            .where(f"node != home AND {box_distance} <= reach")
        )
        cross_leaf_queries.append(candidate_nodes.where("is_leaf").selectExpr(*columns))
        frontier = candidate_nodes.where("NOT is_leaf").selectExpr(*columns)
    cross_leaf_queries = checkpoint(reduce(DataFrame.union, cross_leaf_queries))
    batched_inputs = _batch_leaf_queries(
        leaf_members, cross_leaf_queries, QUERIES_PER_MEMBER * leaf_size
    )
    return same_leaf_pairs.union(_search_leaves(*batched_inputs, count))


def _batch_leaf_queries(
    leaf_members: DataFrame, queries: DataFrame, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each leaf's queries into batches (``turn``) and replicate its members to every batch."""
    leaf_keys = ["group_key", "node"]
    batch_counts = queries.groupBy(*leaf_keys).agg(
        *alias_exprs(turns=f"ceil(count(*) / {batch_size})")
    )
    batch_counts = broadcast_if_small(checkpoint(batch_counts))
    return (
        with_expr_columns(
            leaf_members.join(batch_counts, leaf_keys),
            turn="explode(sequence(0L, turns - 1))",
        ),
        with_expr_columns(
            queries.join(batch_counts, leaf_keys), turn="pmod(xxhash64(id), turns)"
        ),
    )


def _search_leaves(
    leaf_members: DataFrame, queries: DataFrame, count: int
) -> DataFrame:
    """Find each query's ``count`` nearest members in the leaf identified by its ``node``."""

    def search_leaf(leaf: pd.DataFrame) -> pd.DataFrame:
        members = leaf[leaf["is_member"]]
        leaf_queries = leaf[~leaf["is_member"]]
        offsets = range(0, len(leaf_queries), _QUERY_BATCH_SIZE)
        results = [
            _brute_force_knn(leaf_queries[i : i + _QUERY_BATCH_SIZE], members, count)
            for i in offsets
        ]
        return pd.concat(results) if results else pd.DataFrame()

    columns = ("group_key", "node", "turn", "id", "vector")
    combined = leaf_members.selectExpr(*columns, "true AS is_member").union(
        queries.selectExpr(*columns, "false")
    )
    return combined.groupBy("group_key", "node", "turn").applyInPandas(
        search_leaf, _PAIRS_SCHEMA
    )


def _brute_force_knn(
    queries: pd.DataFrame, members: pd.DataFrame, count: int
) -> pd.DataFrame:
    query_ids = queries["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    squared_distances = np.zeros((len(query_ids), len(member_ids)))
    for query_coords, member_coords in zip(
        np.stack(queries["vector"]).T, np.stack(members["vector"]).T
    ):
        squared_distances += np.subtract.outer(query_coords, member_coords) ** 2
    squared_distances[query_ids[:, None] == member_ids] = np.inf
    count = min(count, len(member_ids))
    nearest_indices = np.argpartition(squared_distances, count - 1, axis=1)[:, :count]
    pairs = pd.DataFrame(
        {
            "group_key": queries["group_key"].iloc[0],
            "id": np.repeat(query_ids, count),
            "neighbour_id": member_ids[nearest_indices].ravel(),
            "distance": np.sqrt(
                np.take_along_axis(squared_distances, nearest_indices, axis=1)
            ).ravel(),
        }
    )
    return pairs[pairs["id"] != pairs["neighbour_id"]]
