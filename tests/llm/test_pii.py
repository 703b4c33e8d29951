"""Tests for PII detection. All names, addresses and numbers in this file are synthetic."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shortfinal.llm import queries
from shortfinal.llm.label_model import PRIOR_ACCURACY, fit_label_model
from shortfinal.llm.pii_candidates import BASE_KINDS, find_candidates


def extract_digits(value):
    return [int(c) for c in value if c in "0123456789"]


def passes_luhn_check(digits):
    doubled_sum = sum(sum(divmod(2 * n, 10)) for n in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19
        and passes_luhn_check(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.+- \n(07",
    "b.c",
    "255",
    "256",
    "1.2.",
    "4111",
    "1111",
    "+49 30",
    "é",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_candidates_match_reference_spans(text):
    spans = [candidate[:3] for candidate in find_candidates(text) if candidate.base]
    assert sorted(spans) == sorted(find_reference_spans(text))


def test_pathological_input_is_scanned_in_linear_time():
    text = (
        " ; ".join(unit * 200_000 for unit in ("a", "7", "a.", "Ab")) + " x@example.org"
    )
    assert [candidate.kind for candidate in find_candidates(text)] == ["email"]


def test_every_capitalised_bigram_is_a_candidate():
    text = "Dear Priya Anand Kumar"
    bigrams = [
        text[candidate.start : candidate.end] for candidate in find_candidates(text)
    ]
    assert bigrams == ["Dear Priya", "Priya Anand", "Anand Kumar"]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, PRIOR_ACCURACY])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < [0.5, 0.8, 0.9, 0.9, 0]
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.02)
