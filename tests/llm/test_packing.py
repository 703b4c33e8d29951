"""Tests for tokenization, bin planning and sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortfinal.llm import queries
from shortfinal.llm.packing import assemble_sequences, pack_pieces
from shortfinal.llm.packing_plan import plan_bins


def reference_chunks(tokenizer, text, max_tokens):
    """Return the expected ``(piece, start, length, ids)`` for each chunk of ``text``."""
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )
    boundaries = sorted({0, *range(len(ids), 0, -max_tokens)})
    spans = enumerate(zip(boundaries, boundaries[1:]))
    return [
        (piece, start, end - start, ids[start:end].tobytes())
        for piece, (start, end) in spans
    ]


def count_gapless_sequences(rows, capacity):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


def test_assembled_sequences_preserve_all_non_empty_pieces(spark):
    lengths = [7] * 600 + [None, 0, *range(1, 33)]
    pieces = [
        (i // 300, n, bytes([i // 300]) * 4 * (n or 0)) for i, n in enumerate(lengths)
    ]
    packed = pack_pieces(
        spark.createDataFrame(pieces, "doc_id long, length int, ids binary"), 32
    )
    unpacked = Counter()
    for _, ids, offsets, doc_ids in assemble_sequences(packed).collect():
        assert len(ids) <= 4 * 32
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], len(ids) // 4]):
            unpacked[doc_id, end - start, ids[4 * start : 4 * end]] += 1
    assert unpacked == Counter(piece for piece in pieces if piece[1])


@settings(max_examples=100, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**10)), st.integers(1, 40))
def test_plan_assigns_every_item_once_within_capacity(histogram, num_groups):
    assigned = Counter()
    for count, contents in plan_bins(histogram, 64, num_groups):
        assert count > 0 and 0 < sum(contents.elements()) <= 64
        assigned.update({length: count * n for length, n in contents.items()})
    assert assigned == histogram


def test_plan_uses_fewer_bins_than_best_fit_decreasing():
    # Best-fit decreasing uses 11/9 of the optimal bin count on this classic instance.
    plan = plan_bins({510: 6000, 270: 6000, 260: 6000, 230: 12000}, 1000)
    assert sum(bins.count for bins in plan) <= 9001


@pytest.mark.parametrize("copies", [1, 10**6])
def test_rounded_plan_is_near_optimal_for_long_tailed_lengths(copies):
    token_counts = 1 + np.random.default_rng(0).lognormal(6, 1.2, 40_000).astype(int)
    histogram = Counter(((token_counts - 1) % 1024 + 1).tolist())
    histogram[1024] += int(((token_counts - 1) // 1024).sum())
    plan = plan_bins(
        {length: copies * count for length, count in histogram.items()}, 1024
    )
    assert (
        sum(bins.count for bins in plan) <= 1.001 * copies * token_counts.sum() / 1024
    )


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.range(12).toDF("length"), 8)
