"""Language identification using TF-IDF features of character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shortfinal.llm.columns import (
    nest_input_columns,
    restore_input_columns,
    with_struct_fields,
)
from shortfinal.llm.ftrl import (
    Example,
    FtrlParams,
    fit_temperature,
    fit_weights,
    softmax,
)
from shortfinal.llm.texts import (
    map_texts,
    lengths_to_offsets,
    slice_batches,
    struct_array,
    use_small_batches,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
MAX_TRAINING_ROWS = 2_400
MAX_TRAINING_BYTES = 32_000_000
# Augment each training text with excerpts of these word counts so the model handles short texts.
EXCERPT_WORDS = (2, 5, 12)
# Hold out every fifth training text per language for calibration.
CALIBRATION_EVERY = 5

_NUM_FEATURES = 2**FEATURE_BITS
# Non-letter ASCII characters carry no language signal, so map them to spaces.
_NON_LETTER_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SAMPLE_SCHEMA = pa.schema(
    {"lang": pa.string(), "place": pa.int32(), "text": pa.string()}
)
_DOC_FREQUENCY_SCHEMA = pa.schema({"feature": pa.int64(), "documents": pa.int64()})


class _SampledText(NamedTuple):
    """A sampled training text; ``place`` is its rank within its language."""

    lang: str
    place: int
    text: str


class _CsrMatrix(NamedTuple):
    """A compressed sparse row (CSR) matrix with no empty rows."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Linear model indexed as ``weights[language, columns[feature]]``; unweighted features use column 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits, with one row per text and one column per language."""
        offsets, features, values = _tf_idf(texts, self.idf)
        columns = self.columns.take(features)
        scores = [
            np.add.reduceat(row.take(columns) * values, offsets[:-1])
            for row in self.weights
        ]
        return np.column_stack(scores).astype(float)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its calibrated probability."""
        probs = softmax(self.logits(texts) / self.temperature)
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        predictions = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(predictions == UNDETERMINED, 0.0, probs.max(axis=1))
        return struct_array(lang_pred=pa.array(predictions, pa.string()), score=scores)


def fit_language_model(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a classifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such documents. The weights and the temperature are
    fitted on a hash-based sample of distinct texts, stratified so that each language has an equal
    share of ``max_training_rows`` and ``max_training_bytes``; its last text may exceed the byte
    limit. If no document qualifies, the model always predicts ``UNDETERMINED``.

    The texts are scanned twice, and only the sample is shuffled.
    """
    labelled_df = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    num_languages = max(1, docs.agg(count_distinct("lang")).first()[0])
    if num_languages > max_training_rows:
        raise ValueError(
            f"max_training_rows must allow a text for each of {num_languages} languages"
        )
    marked_df = _mark_sample(
        labelled_df,
        max_training_rows // num_languages,
        max_training_bytes // num_languages,
    )
    idf, sample = _compute_idf_and_sample(marked_df)
    columns = np.zeros(_NUM_FEATURES, np.intp)
    if not sample:
        return LanguageModel(
            (UNDETERMINED,), idf, columns, np.zeros((1, 1), np.float32)
        )

    languages = tuple(sorted({row.lang for row in sample}))
    texts, labels = _with_excerpts(
        [row for row in sample if row.place % CALIBRATION_EVERY], languages
    )
    features, weights = fit_weights(
        list(_iter_examples(texts, labels, idf)), len(languages), ftrl
    )
    columns[features] = np.arange(1, len(features) + 1)
    weights = np.ascontiguousarray(np.pad(weights.T, ((0, 0), (1, 0))), np.float32)
    model = LanguageModel(languages, idf, columns, weights)

    holdout = [row for row in sample if not row.place % CALIBRATION_EVERY]
    texts, labels = _with_excerpts(holdout, languages)
    logits = np.vstack(
        [np.empty((0, len(languages))), *map(model.logits, slice_batches([texts]))]
    )
    return replace(model, temperature=fit_temperature(logits, labels))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using only the text. Requires no shuffle.

    A text that is null or has no letters is ``UNDETERMINED`` with score 0. Ties are broken by
    language sort order.
    """
    return with_struct_fields(
        docs, map_texts("text", "lang_pred string, score double", model.predict)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents, unchanged, predicted in ``languages`` (default: any) with at least ``min_score``."""
    allowed_languages = [
        lang for lang in languages or model.languages if lang != UNDETERMINED
    ]
    scored_df = identify_language(nest_input_columns(docs, text=col("text")), model)
    return restore_input_columns(
        scored_df.where(
            col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
        )
    )


def _count_ngrams(texts: pa.Array) -> _CsrMatrix:
    """Count hashed n-grams per text in a batch slice, after lowercasing and padding with spaces."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    cleaned_text = "".join(padded).encode().translate(_NON_LETTER_TO_SPACE).decode()
    code_points = np.frombuffer(cleaned_text.encode("utf-32-le"), "<u4")
    lengths = np.array(list(map(len, padded)))
    end_offsets = lengths_to_offsets(lengths)[1:]
    # Keys pack the text index above the feature bits. Index len(texts) is a sentinel for invalid keys.
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    char_prefixes = np.repeat(row_prefixes[:-1], lengths)
    keys = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    hashes = np.full(len(code_points), _GOLDEN_RATIO)
    for shift, ngram_keys in enumerate(keys):
        hashes[: len(code_points) - shift] += code_points[shift:]
        hashes *= _GOLDEN_RATIO
        np.bitwise_or(char_prefixes, hashes >> (32 - FEATURE_BITS), out=ngram_keys)
        ngram_keys[(end_offsets[:, None] - 1 - np.arange(shift)).clip(0)] = (
            row_prefixes[-1]
        )
    keys = keys.ravel()
    keys.sort()
    run_starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    distinct_keys = keys[run_starts[:-1]]
    features = (distinct_keys & (_NUM_FEATURES - 1)).astype(np.intp)
    return _CsrMatrix(
        np.searchsorted(distinct_keys, row_prefixes), features, np.diff(run_starts)
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _CsrMatrix:
    """Return L2-normalised TF-IDF rows. Raw term counts favour a mixed text's dominant language."""
    offsets, features, counts = _count_ngrams(texts)
    values = counts.astype(np.float32) * idf.take(features)
    norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    return _CsrMatrix(offsets, features, values / np.repeat(norms, np.diff(offsets)))


def _compute_idf_and_sample(
    marked_df: DataFrame,
) -> tuple[np.ndarray, list[_SampledText]]:
    """Compute IDF over all texts and collect the sampled rows (non-null ``place``) in one scan.

    Each task pre-aggregates its counts. Only the sample and at most one sum per feature are collected.
    """
    combined_schema = pa.schema([*_SAMPLE_SCHEMA, *_DOC_FREQUENCY_SCHEMA])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in slice_batches([batch["text"]]):
                doc_freqs += np.bincount(
                    _count_ngrams(texts).features, minlength=_NUM_FEATURES
                )
            if sampled_rows := batch.drop_null().to_pylist():
                yield pa.RecordBatch.from_pylist(sampled_rows, combined_schema)
        seen_features = np.flatnonzero(doc_freqs)
        null_columns = [
            pa.nulls(len(seen_features), dtype) for dtype in _SAMPLE_SCHEMA.types
        ]
        yield pa.record_batch(
            [*null_columns, seen_features, doc_freqs[seen_features]],
            schema=combined_schema,
        )

    partial_df = marked_df.mapInArrow(
        scan_partition, from_arrow_schema(combined_schema)
    )
    totals_df = partial_df.groupBy("feature", *_SAMPLE_SCHEMA.names).agg(
        F.sum("documents").alias("documents")
    )
    table = totals_df.toArrow()
    sample_table, freq_table = (
        table.select(schema.names).drop_null()
        for schema in (_SAMPLE_SCHEMA, _DOC_FREQUENCY_SCHEMA)
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[freq_table["feature"].to_numpy()] = freq_table["documents"].to_numpy()
    # Every padded text contains a space, so the maximum document frequency is the number of texts.
    idf = 1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))
    return idf.astype(np.float32), sorted(
        _SampledText(**row) for row in sample_table.to_pylist()
    )


def _mark_sample(
    labelled_df: DataFrame, rows_per_language: int, bytes_per_language: int
) -> DataFrame:
    """Return all rows as ``lang, place, text``, with ``place`` set only for texts sampled by hash.

    Texts are bucketed by hash and only each bucket's minimum is kept, so no single task receives
    all rows of a language. Sampling needs only hashes and sizes.
    """
    keyed_df = labelled_df.withColumns(
        {"key": xxhash64("text"), "size": octet_length("text")}
    )
    language_window = Window.partitionBy("lang").orderBy("key")
    sample_keys_df = (
        keyed_df.groupBy("lang", pmod("key", lit(2 * rows_per_language)))
        .agg(F.min("key").alias("key"), min_by("size", "key").alias("size"))
        .withColumn("place", row_number().over(language_window))
        .where(col("place") <= rows_per_language)
        .withColumn("spent", F.sum("size").over(language_window) - col("size"))
        .where(col("spent") <= bytes_per_language)
    )
    return keyed_df.join(
        broadcast(sample_keys_df), ["lang", "key", "size"], "left"
    ).select(*_SAMPLE_SCHEMA.names)


def _with_excerpts(
    sample: list[_SampledText], languages: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the sampled texts augmented with random excerpts, and their language indices."""
    rng = np.random.default_rng(0)
    texts, labels = [], []
    for lang, _, text in sample:
        words = text.split()
        starts = {
            n: rng.integers(len(words) - n + 1) for n in EXCERPT_WORDS if n < len(words)
        }
        texts += [
            text,
            *(" ".join(words[start : start + n]) for n, start in starts.items()),
        ]
        labels += [languages.index(lang)] * (1 + len(starts))
    return pa.array(texts, pa.string()), np.array(labels, int)


def _iter_examples(
    texts: pa.Array, labels: np.ndarray, idf: np.ndarray
) -> Iterator[Example]:
    label_iter = iter(labels.tolist())
    for batch in slice_batches([texts]):
        offsets, features, values = _tf_idf(batch, idf)
        for start, end in zip(offsets, offsets[1:]):
            yield Example(features[start:end], values[start:end], next(label_iter))
