"""Document quality scoring with a classifier trained on human labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from shortfinal.cluster import checkpoint
from shortfinal.llm.boosted_trees import BoostingParams, Forest, fit_forest
from shortfinal.llm.columns import with_struct_fields
from shortfinal.llm.text_statistics import (
    STATISTICS,
    compute_statistics,
    with_statistics,
)
from shortfinal.llm.texts import map_texts, struct_array

MAX_TRAINING_ROWS = 30_000

_SIZE_FEATURES = ("n_words", "n_lines")
_PER_LINE_FEATURES = ("n_words", "n_dup_lines", "n_closed_lines")
_PER_WORD_FEATURES = tuple(
    name for name in STATISTICS if name not in _SIZE_FEATURES + _PER_LINE_FEATURES
)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees on labelled documents, using only text statistics as features.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null and unmatched labels
    are ignored, and multiple labels for the same id are averaged. Training uses at most
    ``max_training_rows`` distinct examples, sampled by id hash. With no training examples, every
    score is 0.5.
    """
    valid_labels = checkpoint(
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Downsample before the limit so each partition doesn't emit a full-size sample of its own.
    modulus = max(1, valid_labels.count() // max_training_rows)
    id_hash = xxhash64("doc_id")
    sampled = (
        valid_labels.filter(id_hash % modulus == 0)
        .orderBy(id_hash)
        .limit(max_training_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = (
        with_statistics(labelled_docs)
        .drop("text")
        .distinct()
        .orderBy(xxhash64("doc_id", *STATISTICS))
        .limit(max_training_rows)
        .toArrow()
    )
    counts = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_forest(
        _build_feature_matrix(counts), examples["quality"].to_numpy(), boosting
    )


def score_quality(docs: DataFrame, forest: Forest, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``), without a shuffle.

    Null and empty texts are scored as texts with zero words.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = forest.probability(_build_feature_matrix(compute_statistics(texts)))
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        docs, map_texts("text", "score double, predicted int", score_batch)
    )


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words = np.maximum(counts["n_words"], 1)
    n_lines = np.maximum(counts["n_lines"], 1)
    return np.column_stack(
        [
            *(np.log1p(counts[name]) for name in _SIZE_FEATURES),
            *(counts[name] / n_words for name in _PER_WORD_FEATURES),
            *(counts[name] / n_lines for name in _PER_LINE_FEATURES),
            counts["n_distinct_words"] / np.sqrt(n_words),
        ]
    )
