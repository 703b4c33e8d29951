"""Tests for minimax sharding against a dynamic programming reference."""

import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shortfinal.llm import queries
from shortfinal.llm.sharding import (
    assign_shards,
    compute_minimax_boundaries,
    write_shards,
)


def optimal_max_shard_size(sizes, num_shards):
    offsets = np.cumsum([0, *sizes])
    range_sizes = np.abs(offsets[:, None] - offsets)
    best = offsets
    for _ in range(num_shards - 1):
        best = np.maximum(best, range_sizes).min(axis=1)
    return best[-1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 5, 8, 40]), min_size=1, max_size=30),
    st.integers(1, 9),
)
def test_boundaries_minimise_max_shard_size(sizes, num_shards):
    offsets = [0, *accumulate(sizes)]
    bounds = compute_minimax_boundaries(pairwise(offsets), offsets[-1], num_shards)
    assert (
        len(bounds) == num_shards + 1
        and bounds == sorted(bounds)
        and bounds[-1] == offsets[-1]
    )
    assert set(bounds) <= set(offsets)
    assert np.diff(bounds).max() == optimal_max_shard_size(sizes, num_shards)


def test_equal_sized_groups_are_distributed_across_all_shards():
    assert set(
        np.diff(compute_minimax_boundaries(pairwise(range(0, 420, 10)), 410, 40))
    ) == {10, 20}


def test_sharding_is_optimal_with_few_groups_per_cut(spark, tmp_path):
    docs = spark.range(900).selectExpr(
        "id doc_id", "id % 700 kin", "1 + id * id % 97 size"
    )
    sharded = assign_shards(docs, 6, col("size"), col("kin"), groups_per_cut=4)
    write_shards(sharded, str(tmp_path / "shards"))
    rows = pq.read_table(tmp_path / "shards").to_pylist()
    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row["shard"])
    ]
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    sizes = [
        sum(row["size"] for row in group)
        for _, group in groupby(rows, lambda row: row["kin"])
    ]
    assert len(sizes) == 700
    assert max(
        sum(row["size"] for row in shard) for shard in shards
    ) == optimal_max_shard_size(sizes, 6)
