"""Tests for SimHash and multi-index hashing against brute-force references."""

import math
from collections import Counter

import numpy as np
import pytest
import xxhash

from shortfinal.llm import queries
from shortfinal.llm.hamming import MAX_CELLS, build_index_tables, link_fingerprints
from shortfinal.llm.simhash import drop_near_duplicates


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_fingerprints(fingerprints, max_distance=4):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, pairs)


@pytest.mark.parametrize(
    ("distance", "segments", "block_rows", "cells"),
    [
        (4, 3, 10_000, None),
        (4, 2, 50, None),
        (4, 3, 50, None),
        (1, 3, 50, None),
        (4, 2, 200, 1025),
    ],
)
def test_connected_components_match_brute_force(
    spark, distance, segments, block_rows, cells
):
    rng = np.random.default_rng(0)

    def flip_bits(value, num_bits):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(64, num_bits, replace=False)
        )

    hub, *seeds = rng.integers(0, 2**64, 400, np.uint64).tolist()
    fingerprints = {
        *seeds,
        *(flip_bits(seed, 1 + n % 6) for n, seed in enumerate(seeds)),
    }
    fingerprints |= {flip_bits(hub, 1 + n % 5) for n in range(400)}
    fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = link_fingerprints(df, distance, segments, block_rows, cells).collect()
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, distance
    )
    assert len(edges) < 10 * len(fingerprints)


@pytest.mark.parametrize(
    ("cells", "copies"), [(8, 5), (1024, 5), (1025, 8), (MAX_CELLS, 8)]
)
def test_few_index_tables_cover_hamming_balls_for_any_cell_count(cells, copies):
    tables = build_index_tables(4, 2, cells)
    assert len(tables) == copies
    assert all(2 ** table.intact.bit_count() >= cells for table in tables)
    assert not any(mask & (t.intact | ~t.segment) for t in tables for mask in t.flips)
    probes = {(table.segment, mask) for table in tables for mask in table.flips}
    assert len(probes) == sum(len(table.flips) for table in tables)
    assert Counter(mask.bit_count() for _, mask in probes) == {
        0: 2,
        1: 64,
        2: math.comb(32, 2),
    }
