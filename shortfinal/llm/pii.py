"""Finding and redacting personal data by weak supervision, without labelled examples.

Regex, gazetteer and context labelers vote on every candidate in the corpus. Spark counts the
distinct patterns of evidence, expectation-maximisation estimates from those counts how reliable
each labeler is, and its posteriors are the soft labels of a logistic span classifier, which also
sees each span's kind and shape. Base candidates are always reported; the classifier adds to them.
"""

from bisect import bisect
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, length, struct

from shortfinal.llm.columns import (
    nest_input_columns,
    restore_input_columns,
    with_struct_fields,
)
from shortfinal.llm.label_model import ABSTAIN, NO, YES, fit_label_model, sigmoid
from shortfinal.llm.pii_candidates import (
    KINDS,
    Candidate,
    extract_digits,
    find_candidates,
)
from shortfinal.llm.pii_gazetteer import SURNAMES
from shortfinal.llm.pii_labelers import LABELERS, extract_mention
from shortfinal.llm.texts import map_texts

# A candidate on which all labelers abstain is more likely harmless than not.
PRIOR = 0.25
L2, NEWTON_STEPS = 0.05, 30

_VOTES = {True: YES, False: NO, None: ABSTAIN}
_LENGTH_BIN_EDGES = (8, 12, 16, 24, 40)
# How many values each trait has: kind, length, share of digits, and having a space.
_TRAIT_CARDINALITIES = (len(KINDS), len(_LENGTH_BIN_EDGES) + 1, 4, 2)
_SPANS_TYPE = "array<struct<kind string, start int, end int, base boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class SpanClassifier:
    """The final classifier's weights, and the labelers' estimated accuracies behind them."""

    weights: np.ndarray
    reliabilities: dict[str, float]

    def spans(self, text: str, min_probability: float) -> list[Candidate]:
        """The accepted candidates of a text, by start and then in the order of ``KINDS``.

        Accepted pairs of words that overlap become one name.
        """
        candidates = find_candidates(text)
        accepted = [one for one in candidates if one.base]
        if doubtful := [one for one in candidates if not one.base]:
            evidence = np.array([_extract_features(text, one) for one in doubtful])
            likely = (
                sigmoid(_build_design_matrix(evidence) @ self.weights) > min_probability
            )
            unopposed = (_parts(evidence)[1] != NO).all(axis=1)
            accepted += _extend_name_spans(text, doubtful, likely, unopposed)
        return sorted(accepted, key=lambda one: (one.start, KINDS.index(one.kind)))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Learn from all candidates of all documents, in one scan.

    Only one count per pattern of evidence is collected. All evidence is categorical, so
    there are under two million patterns whatever the corpus, and in practice a few hundred.
    A corpus without candidates gives a classifier that adds nothing to the base spans.
    """

    def evidence(texts: pa.Array) -> pa.Array:
        found = [
            [_extract_features(t, one) for one in find_candidates(t)]
            for t in texts.to_pylist()
        ]
        return pa.array(found, pa.list_(pa.list_(pa.int8())))

    each = explode(map_texts("text", "array<array<tinyint>>", evidence))
    counted = sorted(
        docs.select(each.alias("evidence")).groupBy("evidence").count().collect()
    )
    width = 1 + len(LABELERS) + len(_TRAIT_CARDINALITIES)
    patterns = np.array([pattern for pattern, _ in counted], int).reshape(-1, width)
    counts = np.array([count for _, count in counted], float)

    base, votes, _ = _parts(patterns)
    label_model = fit_label_model(votes, counts, PRIOR, known_yes=base)
    soft_labels = np.where(base, 1.0, label_model.posterior(votes))
    # Logarithms keep one flood of like candidates from drowning out the rare kinds.
    weights = _fit_logistic(
        _build_design_matrix(patterns), soft_labels, np.log1p(counts)
    )
    names = [labeler.__name__ for labeler in LABELERS]
    return SpanClassifier(weights, dict(zip(names, label_model.accuracies.tolist())))


def detect_pii(
    docs: DataFrame, classifier: SpanClassifier, min_probability: float = 0.5
) -> DataFrame:
    """Add ``spans``, an array of ``kind, start, end, base`` in code points. Needs no shuffle.

    Null and empty texts get an empty array. Spans of different kinds may overlap.
    """

    def find(texts: pa.Array) -> pa.Array:
        found = [classifier.spans(text, min_probability) for text in texts.to_pylist()]
        return pa.array(found, _SPANS_ARROW_TYPE)

    return with_struct_fields(
        docs, struct(map_texts("text", _SPANS_TYPE, find).alias("spans"))
    )


def redact_pii(
    docs: DataFrame, classifier: SpanClassifier, min_probability: float = 0.5
) -> DataFrame:
    """Replace each span of ``text`` by its kind, as in ``[EMAIL]``. Needs no shuffle.

    Overlapping spans become one marker, that of the first. A marker can lay bare a value that ran
    into its span, such as a card number before an IP address; that goes too, so no base span is
    left. A changed text's ``n_chars``, if there is such a column, is counted anew. Clean, empty
    and null texts stay as they are.
    """

    def redacted(text: str) -> str | None:
        """``None`` for a clean text, which need not travel back to Spark."""
        masked = None
        spans = classifier.spans(text, min_probability)
        while spans:
            masked = _mask_spans(masked or text, spans)
            spans = classifier.spans(masked, min_probability=1)
        return masked

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(redacted, texts.to_pylist())), pa.string())

    rows = nest_input_columns(docs, masked=map_texts("text", "string", redact))
    doc = col("doc").withField("text", coalesce("masked", "doc.text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", coalesce(length("masked"), "doc.n_chars"))
    return restore_input_columns(rows.select(doc.alias("doc")))


def _extend_name_spans(
    text: str, candidates: list[Candidate], likely: np.ndarray, unopposed: np.ndarray
) -> list[Candidate]:
    """The likely candidates, with each name grown over the pairs of words that continue it.

    Most surnames are in no list, so until a name ends in a listed one, it also takes in the next
    pair if no labeler votes against that.
    """
    spans: list[Candidate] = []
    for one, accept, may_continue in zip(candidates, likely, unopposed):
        if spans and spans[-1].kind == one.kind == "name" and one.start < spans[-1].end:
            is_complete = text[one.start : spans[-1].end].lower() in SURNAMES
            if accept or (may_continue and not is_complete):
                spans[-1] = spans[-1]._replace(end=one.end)
        elif accept:
            spans.append(one)
    return spans


def _mask_spans(text: str, spans: list[Candidate]) -> str:
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def _extract_features(text: str, candidate: Candidate) -> list[int]:
    """Whether the candidate is a base one, the labelers' votes, and its traits."""
    mention = extract_mention(text, candidate)
    return [
        int(candidate.base),
        *(_VOTES[labeler(mention)] for labeler in LABELERS),
        KINDS.index(candidate.kind),
        bisect(_LENGTH_BIN_EDGES, len(mention.value)),
        3 * len(extract_digits(mention.value)) // len(mention.value),
        int(" " in mention.value),
    ]


def _parts(evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base, votes, traits = np.split(evidence, [1, 1 + len(LABELERS)], axis=1)
    return base[:, 0] == 1, votes, traits


def _build_design_matrix(evidence: np.ndarray) -> np.ndarray:
    """The classifier's inputs: the signed votes, and an indicator for each value of each trait."""
    _, votes, traits = _parts(evidence)
    return np.hstack(
        [votes, *(np.eye(n)[trait] for n, trait in zip(_TRAIT_CARDINALITIES, traits.T))]
    )


def _fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, importance: np.ndarray
) -> np.ndarray:
    weights = np.zeros(inputs.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(inputs @ weights)
        gradient = inputs.T @ (importance * (predicted - labels)) + L2 * weights
        curvature = inputs.T * (importance * predicted * (1 - predicted)) @ inputs
        weights -= np.linalg.solve(curvature + L2 * np.eye(len(weights)), gradient)
    return weights
