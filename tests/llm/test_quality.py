"""Tests for document statistics, labelling functions and boosted trees."""

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given

from shortfinal.llm import queries
from shortfinal.llm.boosted_trees import fit_forest
from shortfinal.llm.label_model import sigmoid
from shortfinal.llm.text_statistics import compute_statistics

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_extended_statistics_match_hand_computed_values():
    counts = compute_statistics(
        pa.array(["The cat, the CAT!\nno no no 42\n\nThe end."])
    )
    assert {
        name: int(count[0])
        for name, count in counts.items()
        if name not in BASE_METRICS
    } == {
        "n_digits": 2,
        "n_exclamations": 1,
        "n_plain_words": 9,
        "n_stop_words": 3,
        "n_upper_words": 1,
        "n_distinct_words": 7,
        "n_top_word": 3,
        "n_stutter_words": 2,
        "n_lines": 3,
        "n_closed_lines": 2,
    }


def test_forest_learns_xor_and_matches_reference_traversal():
    rows = np.random.default_rng(0).random((3000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    forest = fit_forest(rows[:2500], labels[:2500].astype(float))
    probabilities = forest.probability(rows[2500:])
    assert ((probabilities > 0.5) == labels[2500:]).mean() > 0.97

    def traverse(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    logits = [
        forest.base + sum(traverse(row, *tree) for tree in trees) for row in rows[2500:]
    ]
    np.testing.assert_allclose(probabilities, sigmoid(np.array(logits)))
