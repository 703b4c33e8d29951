"""Connected components of a graph given as a table of edges.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a
component's size, not with its diameter. Between iterations each task also contracts the edges in
its own partition, which acts like a map-side combine and eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint, materialize
from shortfinal.functions.expressions import alias_exprs
from shortfinal.operators.groups import with_group_totals

MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Map each node to the smallest node in its component, as ``node, root`` rows.

    ``edges`` must have two non-null columns of the same type, integer or string. Nodes that are
    their own root are omitted.
    """
    links = _contract_partitions(edges.toDF("node", "root"), max_task_edges)
    while not _has_converged(links):
        links = _contract_partitions(
            _small_star(materialize(_large_star(links))), max_task_edges
        )
    return links


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find array; ``root[i]`` is the smallest index connected to i."""
    while (root[left] != root[right]).any():
        pairs = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, pairs[1], pairs[0])
        while (root != root[root]).any():
            root = root[root]
    return root


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = links.union(links.select("root", "node"))
    neighbours = with_group_totals(
        bidirectional, ["node"], ["root"], lowest="min(root)"
    )
    return neighbours.where("root > node").selectExpr(
        "root AS node", "least(lowest, node) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(links, ["node"], ["root"], lowest="min(root)")
    return neighbours.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether the links form stars, i.e. every child node has exactly one link."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        *alias_exprs(unsettled="bool_or(points) AND count(*) > 1")
    )
    return node_status.where("unsettled").isEmpty()


def _contract_partitions(edges: DataFrame, max_edges: int) -> DataFrame:
    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, edge_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), max_edges):
                buffer.append(batch.iloc[start : start + max_edges])
                edge_count += len(buffer[-1])
                if edge_count >= max_edges:
                    yield _to_star_edges(pd.concat(buffer))
                    buffer, edge_count = [], 0
        if buffer:
            yield _to_star_edges(pd.concat(buffer))

    distinct_edges = edges.where("node != root").distinct()
    return checkpoint(
        distinct_edges.mapInPandas(contract_partition, distinct_edges.schema)
    )


def _to_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Replace the edges with links to each component's smallest node, preserving connectivity."""
    nodes, codes = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    root = union_components(np.arange(len(nodes)), *codes.reshape(2, -1))
    is_child = root != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[is_child], "root": nodes[root[is_child]]})
