"""Quality filtering by a weighted vote of heuristic rules.

Requiring every rule to pass would drop any document that fails a single noisy rule. Instead, each
rule votes or abstains, rule accuracies are estimated from their agreement across the whole corpus,
and a document is kept if it is likely to be good given all votes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, exp, expr, lit, when

from shortfinal.llm.columns import nest_input_columns, restore_input_columns
from shortfinal.llm.label_model import (
    ABSTAIN,
    NO,
    YES,
    LabelModel,
    fit_label_model,
    logit,
)
from shortfinal.llm.text_statistics import with_statistics

# Ratios are unreliable below this word count, so every rule abstains.
MIN_VOTING_WORDS = 20


class Rule(NamedTuple):
    """A pair of SQL predicates on document statistics. The rule abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return ``YES`` for a good document, ``NO`` for a bad one, or ``ABSTAIN``."""
        return (
            when(col("n_words") < MIN_VOTING_WORDS, ABSTAIN)
            .when(expr(self.bad), NO)
            .when(expr(self.good), YES)
            .otherwise(ABSTAIN)
        )


# In prose, vocabulary size grows at least as fast as the square root of the word count.
_LEXICAL_DIVERSITY = "n_distinct_words / sqrt(n_words)"

RULES = (
    Rule(
        "plain_words",
        "n_plain_words / n_words < 0.7",
        "n_plain_words / n_words >= 0.85",
    ),
    Rule(
        "stop_words", "n_stop_words / n_words < 0.03", "n_stop_words / n_words >= 0.08"
    ),
    Rule(
        "line_endings",
        "n_closed_lines / n_lines < 0.2",
        "n_closed_lines / n_lines >= 0.7",
    ),
    Rule("variety", f"{_LEXICAL_DIVERSITY} < 2.5", f"{_LEXICAL_DIVERSITY} > 5"),
    Rule("symbols", "n_symbols / n_words > 0.1"),
    Rule("digits", "n_digits / word_chars > 0.3"),
    Rule("capitals", "n_upper_words / n_words > 0.5"),
    Rule("exclamations", "n_exclamations / n_words > 0.2"),
    Rule("word_length", "word_chars / n_words NOT BETWEEN 3 AND 10"),
    Rule("dominant_word", "n_top_word / n_words > 0.25"),
    Rule("stutter", "n_stutter_words / n_words > 0.15"),
    Rule("repeated_phrases", "n_repeat_words / n_words > 0.3"),
    Rule("repeated_lines", "n_dup_lines / n_lines > 0.3"),
)


def fit_rules(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the full ``with_statistics`` output, without labels."""
    votes = array(*(rule.vote() for rule in rules)).alias("votes")
    pattern_counts = sorted(statistics.groupBy(votes).count().collect())
    vote_matrix = np.array([votes for votes, _ in pattern_counts]).reshape(
        -1, len(rules)
    )
    return fit_label_model(
        vote_matrix, np.array([count for _, count in pattern_counts], float)
    )


def apply_quality_rules(
    statistics: DataFrame,
    model: LabelModel,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the quality result columns to the ``with_statistics`` output, without a shuffle.

    ``base_failed``: too short or too repetitive, regardless of votes. Null and empty texts
    count as too short.
    ``kept``: not ``base_failed``, and ``probability`` is at least ``min_probability``.
    ``probability``: posterior that the document is good; the model's prior if all rules abstain.
    ``objections``: comma-separated names of the rules that voted ``NO``.
    """
    log_odds = lit(float(logit(model.prior)))
    for rule, weight in zip(rules, model.weights.tolist(), strict=True):
        log_odds += rule.vote() * weight
    probability = 1 / (1 + exp(-log_odds))
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    violated_rules = [when(rule.vote() == NO, rule.name) for rule in rules]
    return statistics.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (probability >= min_probability),
            "probability": probability,
            "objections": concat_ws(",", *violated_rules),
        }
    )


def filter_by_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Fit the rules on ``docs`` and return the rows that pass ``apply_quality_rules``, unchanged.

    The texts are scanned twice and never shuffled.
    """
    statistics = with_statistics(nest_input_columns(docs, text=col("text")))
    scored = apply_quality_rules(
        statistics, fit_rules(statistics), min_probability=min_probability
    )
    return restore_input_columns(scored.filter("kept"))
